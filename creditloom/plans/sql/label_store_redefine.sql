-- uses: monthly_reports
SELECT nullif(loan_id, '') AS loan_id, nullif(customer_id, '') AS customer_id,
    (dpd >= if(year(snapshot_date) = 2023, 90, 30))::INTEGER AS label,
    if(year(snapshot_date) = 2023, '90dpd_9mob', '30dpd_6mob') AS label_def, snapshot_date
FROM monthly_reports
WHERE installment_num = if(year(snapshot_date) = 2023, 9, 6)
