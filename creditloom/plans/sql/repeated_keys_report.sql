-- uses: reporting_months
WITH keyed AS (
    SELECT 'loans' AS source, snapshot_date, loan_id AS key, count(*) AS row_count,
        count(DISTINCT row(*COLUMNS(* EXCLUDE loan_id))) AS variants
    FROM loan_daily GROUP BY 2, 3
    UNION ALL
    SELECT 'attributes', snapshot_date, trim(lower(customer_id), ' '), count(*), count(DISTINCT row(*COLUMNS(* EXCLUDE customer_id)))
    FROM customer_attributes GROUP BY 2, 3
    UNION ALL
    SELECT 'financials', snapshot_date, trim(lower(customer_id), ' '), count(*), count(DISTINCT row(*COLUMNS(* EXCLUDE customer_id)))
    FROM customer_financials GROUP BY 2, 3
    UNION ALL
    SELECT 'clickstream', snapshot_date, trim(lower(customer_id), ' '), count(*), count(DISTINCT row(*COLUMNS(* EXCLUDE customer_id)))
    FROM clickstream GROUP BY 2, 3
)
SELECT source, snapshot_date, sum(keyed.row_count)::BIGINT AS row_count, count(*) AS key_count,
    count(*) FILTER (keyed.row_count > 1) AS repeated_keys, count(*) FILTER (variants > 1) AS conflicting_keys,
    max(keyed.row_count) AS max_rows_per_key
FROM keyed SEMI JOIN reporting_months USING (snapshot_date)
WHERE key IS NOT NULL
GROUP BY source, snapshot_date
