-- uses: silver_numbers
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM silver_numbers
GROUP BY column_name
