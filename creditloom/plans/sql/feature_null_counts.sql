-- uses: silver_features
SELECT column_name, null_rows, (SELECT count(*) FROM silver_features) AS total_rows,
    row_number() OVER (ORDER BY null_rows DESC, column_name)::INTEGER AS rank
FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM silver_features) UNPIVOT (null_rows FOR column_name IN (COLUMNS(*)))
