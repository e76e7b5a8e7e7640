-- uses: monthly_reports
SELECT dpd_threshold, mob, dpd_threshold || 'dpd_' || mob || 'mob' AS label_def, count(dpd) AS label_rows,
    count(*) FILTER (dpd >= dpd_threshold) AS bad_rows, bad_rows / nullif(label_rows, 0) AS bad_rate
FROM (SELECT unnest([1, 30, 60, 90]) AS dpd_threshold, range::INTEGER AS mob FROM range(1, 11))
LEFT JOIN monthly_reports ON installment_num = mob
GROUP BY dpd_threshold, mob
