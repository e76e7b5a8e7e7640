-- uses: reporting_months
WITH cents AS (
    SELECT DISTINCT loan_id, snapshot_date,
        try_cast(round(COLUMNS('^(due_amt|paid_amt|overdue_amt|balance)$') * 100) AS BIGINT) AS "\0"
    FROM loan_daily SEMI JOIN reporting_months USING (snapshot_date)
    WHERE loan_id IS NOT NULL AND abs(COLUMNS('^(due_amt|paid_amt|overdue_amt|balance)$')) <= 1e12
        AND NOT isnan(due_amt + paid_amt + overdue_amt + balance)
), usable AS (
    SELECT * FROM cents QUALIFY count(*) OVER (PARTITION BY loan_id, snapshot_date) = 1
)
SELECT later.loan_id, later.snapshot_date,
    later.balance - (earlier.balance - later.paid_amt) AS balance_gap_cents,
    later.overdue_amt - (earlier.overdue_amt + later.due_amt - later.paid_amt) AS overdue_gap_cents
FROM usable later
JOIN usable earlier ON earlier.loan_id = later.loan_id AND earlier.snapshot_date = later.snapshot_date - INTERVAL 1 MONTH
WHERE balance_gap_cents <> 0 OR overdue_gap_cents <> 0
