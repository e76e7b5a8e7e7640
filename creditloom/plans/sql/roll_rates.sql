-- uses: loan_months
SELECT a.snapshot_date, a.state AS from_state, b.state AS to_state, count(*) AS loans,
    count(*) / sum(count(*)) OVER (PARTITION BY a.snapshot_date, a.state) AS share
FROM loan_months a JOIN loan_months b ON b.loan_id = a.loan_id AND b.snapshot_date = a.snapshot_date + INTERVAL 1 MONTH
GROUP BY a.snapshot_date, a.state, b.state
