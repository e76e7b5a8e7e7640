-- uses: monthly_reports
SELECT loan_id, min(snapshot_date) FILTER (installment_num = 6) AS snapshot_date,
    (max(dpd) FILTER (installment_num = 6) >= 30)::INTEGER AS label, (max(dpd) >= 30)::INTEGER AS ever_label,
    max(dpd) AS worst_dpd, min(installment_num) FILTER (dpd >= 30) AS first_bad_mob
FROM monthly_reports
WHERE loan_id IS NOT NULL AND installment_num BETWEEN 0 AND 6
GROUP BY loan_id
HAVING bool_or(installment_num = 6)
