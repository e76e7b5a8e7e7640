-- uses: monthly_reports
SELECT nullif(loan_id, '') AS loan_id, nullif(customer_id, '') AS customer_id, loan_start_date, snapshot_date,
    overdue_amt, balance, dpd, (dpd >= 30)::INTEGER AS dpd_flag
FROM monthly_reports
WHERE installment_num = 10 AND loan_start_date < DATE '2024-01-01'
