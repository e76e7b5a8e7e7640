-- uses: monthly_reports
SELECT loan_id, snapshot_date, max(dpd) AS dpd, least(max(missed), 4) AS state, max(balance) AS balance
FROM monthly_reports
WHERE loan_id IS NOT NULL
GROUP BY ALL
