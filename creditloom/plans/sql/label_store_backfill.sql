-- uses: reporting_months, monthly_reports
SELECT snapshot_date, count(r.snapshot_date) AS loan_rows, count(*) FILTER (overdue_amt > 0) AS overdue_rows,
    count(*) FILTER (installment_num = 6) AS label_rows,
    count(*) FILTER (installment_num = 6 AND dpd >= 30) AS bad_rows,
    bad_rows / nullif(label_rows, 0) AS bad_rate
FROM reporting_months LEFT JOIN monthly_reports r USING (snapshot_date)
GROUP BY snapshot_date
