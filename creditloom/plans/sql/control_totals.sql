-- uses: reporting_months, silver_loans, silver_features, gold_labels, gold_features
SELECT snapshot_date,
    (SELECT count(*) FROM silver_loans WHERE snapshot_date = m.snapshot_date) AS silver_loan_rows,
    (SELECT coalesce(sum(dpd), 0)::BIGINT FROM silver_loans WHERE snapshot_date = m.snapshot_date) AS dpd_sum,
    (SELECT count(*) FROM silver_features WHERE snapshot_date = m.snapshot_date) AS silver_feature_rows,
    (SELECT count(*) FROM gold_labels WHERE snapshot_date = m.snapshot_date) AS label_rows,
    (SELECT count(*) FROM gold_labels WHERE snapshot_date = m.snapshot_date AND label = 1) AS bad_rows,
    (SELECT count(*) FROM gold_features WHERE snapshot_date = m.snapshot_date) AS gold_feature_rows
FROM reporting_months m
