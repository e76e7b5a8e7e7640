-- uses: labelled_numbers
WITH ranked AS (
    SELECT feature, label, rank() OVER ordered + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS midrank,
        sum(label) OVER ordered / nullif(sum(label) OVER whole, 0)
            - sum(1 - label) OVER ordered / nullif(sum(1 - label) OVER whole, 0) AS gap
    FROM labelled_numbers
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY feature), ordered AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, count(*) FILTER (label = 1) AS bad_rows, count(*) FILTER (label = 0) AS good_rows,
    (sum(midrank * label) - bad_rows * (bad_rows + 1) / 2) / nullif(bad_rows * good_rows, 0) AS auc, max(abs(gap)) AS ks
FROM (SELECT DISTINCT feature FROM labelled_numbers) LEFT JOIN ranked USING (feature)
GROUP BY feature
