-- uses: monthly_reports
SELECT nullif(loan_id, '') AS loan_id, nullif(customer_id, '') AS customer_id,
    (dpd >= 30)::INTEGER AS label, '30dpd_6mob' AS label_def, snapshot_date
FROM monthly_reports
WHERE installment_num = 6
