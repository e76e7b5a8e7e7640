-- uses: reporting_months, silver_features, gold_features
WITH gold AS (
    SELECT snapshot_date, count(*) AS gold_rows, count(DISTINCT customer_id) AS gold_customers,
        count(coalesce(*COLUMNS('^fe_'))) AS with_clickstream, avg(monthly_balance_log) AS mean_balance_log
    FROM gold_features
    GROUP BY snapshot_date
)
SELECT snapshot_date,
    (SELECT count(*) FROM customer_attributes WHERE snapshot_date = m.snapshot_date) AS attribute_rows,
    (SELECT count(*) FROM silver_features WHERE snapshot_date = m.snapshot_date) AS silver_rows,
    coalesce(gold_rows, 0) AS gold_rows, coalesce(gold_customers, 0) AS gold_customers,
    coalesce(with_clickstream, 0) AS gold_rows_with_clickstream, mean_balance_log
FROM reporting_months m LEFT JOIN gold USING (snapshot_date)
