-- uses: gold_labels
SELECT DISTINCT * FROM gold_labels
