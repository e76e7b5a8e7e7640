-- uses: delivered_lines, delivered_files
WITH cells AS (
    SELECT feed, file_date, unnest(header) AS column_name, unnest(coalesce(fields, [])) AS value
    FROM delivered_lines JOIN delivered_files USING (file_id)
)
SELECT feed, file_date, column_name,
    CASE
        WHEN count(value) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) AND count(try_cast(value AS INTEGER)) = count(value) THEN 'int'
        WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AND count(try_cast(value AS DATE)) = count(value)
            THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS value_count
FROM cells
GROUP BY feed, file_date, column_name
