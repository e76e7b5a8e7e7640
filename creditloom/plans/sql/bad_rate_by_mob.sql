-- uses: monthly_reports
SELECT coalesce(installment_num, 0) AS mob, count(*) AS row_count, count(*) FILTER (dpd >= 30) AS bad_rows,
    bad_rows / row_count AS bad_rate
FROM monthly_reports
WHERE loan_start_date < DATE '2024-01-01'
GROUP BY 1
