-- uses: reporting_months, gold_features
WITH RECURSIVE cells AS (
    UNPIVOT (SELECT snapshot_date AS day, (COLUMNS(*) IS NULL)::INTEGER FROM gold_features)
    ON COLUMNS(* EXCLUDE (day)) INTO NAME name VALUE is_null
), counted AS (
    SELECT day, name, count(*) AS row_count, sum(is_null)::BIGINT AS nulls FROM cells GROUP BY ALL
), profiles AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS step, coalesce(max(row_count), 0) AS row_count,
        list(name ORDER BY name) AS names, list(nulls ORDER BY name) AS nulls
    FROM reporting_months LEFT JOIN counted ON day = snapshot_date
    GROUP BY snapshot_date
), judged AS (
    SELECT 0::BIGINT AS step, NULL::DATE AS snapshot_date, []::VARCHAR[] AS failed_checks, 0::BIGINT AS baseline_rows,
        0::BIGINT AS row_count, []::STRUCT(size BIGINT, nulls BIGINT[])[] AS baseline
    UNION ALL
    SELECT step, snapshot_date, failed, pooled, row_count,
        if(failed = [], list_prepend({size: row_count, nulls: nulls}, baseline)[:3], baseline)
    FROM (
        SELECT *, CASE WHEN row_count = 0 THEN ['empty'] WHEN pooled = 0 THEN [] ELSE list_sort(
            if(2 * row_count * len(baseline) < pooled OR row_count * len(baseline) > 2 * pooled, ['volume'], [])
            || list_filter(names, lambda name, i: row_count * pooled < 4 * (nulls[i] * pooled - row_count * (
                baseline[1].nulls[i] + coalesce(baseline[2].nulls[i], 0) + coalesce(baseline[3].nulls[i], 0))))
        ) END AS failed
        FROM (
            SELECT p.*, j.baseline, coalesce(list_sum([month.size FOR month IN j.baseline]), 0)::BIGINT AS pooled
            FROM judged j JOIN profiles p ON p.step = j.step + 1
        )
    )
)
SELECT snapshot_date, failed_checks, baseline_rows, if(failed_checks = [], row_count, 0) AS published_rows,
    if(failed_checks = [], 0, row_count) AS quarantined_rows
FROM judged
WHERE step > 0
