SELECT
    nullif(loan_id, '') AS loan_id, nullif(customer_id, '') AS customer_id, loan_start_date, tenure, installment_num,
    CASE WHEN NOT isnan(COLUMNS('^(.*_amt|balance)$')) THEN COLUMNS('^(.*_amt|balance)$') END AS "\0",
    snapshot_date
FROM loan_daily
WHERE snapshot_date = DATE '2023-07-01'
