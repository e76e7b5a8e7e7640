-- uses: bound_verdicts
SELECT column_name, count(*) AS total_rows, count(*) FILTER (passed IS NULL) AS null_rows,
    count(*) FILTER (NOT passed) AS out_of_bounds_rows, count(*) FILTER (passed IS NOT TRUE AND failures = 1) AS only_cause_rows
FROM (SELECT unnest(map_keys(verdicts)) AS column_name, unnest(map_values(verdicts)) AS passed, failures FROM bound_verdicts)
GROUP BY column_name
UNION ALL
SELECT 'any', count(*), count(*) FILTER (list_count(map_values(verdicts)) < 13),
    count(*) FILTER (list_count(map_values(verdicts)) = 13 AND failures > 0), count(*) FILTER (failures = 1)
FROM bound_verdicts
