-- uses: reporting_months, silver_loans, silver_features, gold_labels, gold_features
WITH stored AS (
    SELECT 'bronze_loans' AS store, snapshot_date FROM loan_daily
    UNION ALL SELECT 'bronze_attributes', snapshot_date FROM customer_attributes
    UNION ALL SELECT 'bronze_financials', snapshot_date FROM customer_financials
    UNION ALL SELECT 'bronze_clickstream', snapshot_date FROM clickstream
    UNION ALL SELECT 'silver_loans', snapshot_date FROM silver_loans
    UNION ALL SELECT 'silver_features', snapshot_date FROM silver_features
    UNION ALL SELECT 'gold_labels', snapshot_date FROM gold_labels
    UNION ALL SELECT 'gold_features', snapshot_date FROM gold_features
), expected AS (
    SELECT unnest(['bronze_loans', 'bronze_attributes', 'bronze_financials', 'bronze_clickstream',
        'silver_loans', 'silver_features', 'gold_labels', 'gold_features']) AS store, snapshot_date
    FROM reporting_months
)
SELECT store, snapshot_date, count(stored.store) AS row_count
FROM expected LEFT JOIN stored USING (store, snapshot_date)
GROUP BY ALL
