-- uses: gold_labels, gold_features
SELECT snapshot_date, count(*) AS label_rows,
    count(*) FILTER (EXISTS (FROM gold_features f WHERE f.customer_id = l.customer_id)) AS raw_matches,
    count(*) FILTER (EXISTS (FROM gold_features f WHERE f.customer_id = trim(lower(l.customer_id), ' '))) AS normalized_matches,
    count(*) FILTER (EXISTS (FROM gold_features f WHERE f.customer_id = trim(lower(l.customer_id), ' ')
        AND f.snapshot_date <= l.snapshot_date - INTERVAL 6 MONTH)) AS timely_matches
FROM gold_labels l
GROUP BY snapshot_date
