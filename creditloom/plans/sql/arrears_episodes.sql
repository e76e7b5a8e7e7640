-- uses: loan_months
WITH runs AS (
    SELECT *, snapshot_date - to_months(row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date)::INTEGER) AS run
    FROM loan_months
    WHERE dpd > 0
), spells AS (
    SELECT loan_id, min(snapshot_date) AS first_month, max(snapshot_date) AS last_month, count(*)::INTEGER AS months,
        max(dpd) AS worst_dpd
    FROM runs
    GROUP BY loan_id, run
)
SELECT *, EXISTS (FROM loan_months WHERE loan_id = s.loan_id AND snapshot_date = s.last_month + INTERVAL 1 MONTH) AS cured
FROM spells s
