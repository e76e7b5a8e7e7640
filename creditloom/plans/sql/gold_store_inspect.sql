-- uses: gold_labels, gold_features
WITH filled AS (
    SELECT 'gold_labels' AS store, *
    FROM (SELECT count(COLUMNS(*)) AS "\0" FROM gold_labels) UNPIVOT (filled_rows FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gold_features', *
    FROM (SELECT count(COLUMNS(*)) AS "\0" FROM gold_features) UNPIVOT (filled_rows FOR column_name IN (COLUMNS(*)))
), types AS (
    SELECT 'gold_labels' AS store, *
    FROM (SELECT typeof(first(COLUMNS(*))) AS "\0" FROM gold_labels) UNPIVOT (kind FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gold_features', *
    FROM (SELECT typeof(first(COLUMNS(*))) AS "\0" FROM gold_features) UNPIVOT (kind FOR column_name IN (COLUMNS(*)))
), sizes AS (
    SELECT 'gold_labels' AS store, count(*) AS row_count, count(DISTINCT snapshot_date) AS months,
        min(snapshot_date) AS first_month, max(snapshot_date) AS last_month
    FROM gold_labels
    UNION ALL
    SELECT 'gold_features', count(*), count(DISTINCT snapshot_date), min(snapshot_date), max(snapshot_date)
    FROM gold_features
)
SELECT store, column_name,
    CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'VARCHAR[]' THEN 'array<string>' WHEN 'INTEGER' THEN 'int'
        ELSE lower(kind) END AS data_type,
    row_count, filled_rows, months, first_month, last_month
FROM filled JOIN types USING (store, column_name) JOIN sizes USING (store)
