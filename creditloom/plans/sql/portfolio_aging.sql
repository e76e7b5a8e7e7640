-- uses: loan_months
WITH bands AS (
    SELECT snapshot_date,
        CASE WHEN dpd = 0 THEN '0' WHEN dpd < 30 THEN '1-29' WHEN dpd < 60 THEN '30-59' WHEN dpd < 90 THEN '60-89' ELSE '90+' END AS band,
        count(*) AS loans, sum(balance::DOUBLE) AS balance
    FROM loan_months
    GROUP BY 1, 2
)
SELECT *, balance / nullif(sum(balance) OVER (PARTITION BY snapshot_date), 0) AS balance_share FROM bands
