-- uses: silver_numbers
WITH ranges AS (
    SELECT column_name, min(value) - if(min(value) = max(value), 0.5, 0) AS range_min,
        max(value) + if(min(value) = max(value), 0.5, 0) AS range_max
    FROM silver_numbers
    WHERE value IS NOT NULL
    GROUP BY column_name
), binned AS (
    SELECT column_name, least(floor(30 * (value - range_min) / (range_max - range_min) + 1e-9), 29) AS bin, value
    FROM silver_numbers JOIN ranges USING (column_name)
    WHERE value IS NOT NULL
)
SELECT column_name, bin, range_min, range_max, count(value) AS row_count
FROM (SELECT *, unnest(range(30))::INTEGER AS bin FROM ranges) LEFT JOIN binned USING (column_name, bin)
GROUP BY ALL
