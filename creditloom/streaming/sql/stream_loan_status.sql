-- uses: loan_reports
SELECT loan_id, last_snapshot_date,
    max(dpd) FILTER (snapshot_date = last_snapshot_date) AS current_dpd,
    max(balance) FILTER (snapshot_date = last_snapshot_date) AS current_balance,
    max(dpd) AS worst_dpd, min(snapshot_date) FILTER (dpd >= 30) AS first_bad_date
FROM (SELECT *, max(snapshot_date) OVER (PARTITION BY loan_id) AS last_snapshot_date FROM loan_reports)
WHERE loan_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY loan_id, last_snapshot_date
