-- uses: monthly_reports
SELECT snapshot_date, coalesce(installment_num, 0) AS mob, count(*) AS row_count, count(*) FILTER (dpd >= 30) AS bad_rows,
    bad_rows / row_count AS bad_rate
FROM monthly_reports
GROUP BY 1, 2
