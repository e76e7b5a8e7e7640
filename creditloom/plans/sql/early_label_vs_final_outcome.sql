-- uses: monthly_reports
WITH outcomes AS (
    SELECT loan_id, installment_num AS mob, max(dpd) >= 30 AS bad
    FROM monthly_reports
    WHERE loan_start_date < DATE '2024-01-01'
    GROUP BY ALL
), paired AS (
    SELECT e.mob, e.bad AS early, f.bad AS late FROM outcomes e JOIN outcomes f ON f.loan_id = e.loan_id AND f.mob = 10
)
SELECT mob, count(*) FILTER (early AND late) AS bad_both, count(*) FILTER (early AND NOT late) AS bad_early_only,
    count(*) FILTER (NOT early AND late) AS bad_final_only, count(*) FILTER (NOT early AND NOT late) AS good_both,
    bad_both / nullif(bad_both + bad_early_only, 0) AS "precision", bad_both / nullif(bad_both + bad_final_only, 0) AS recall
FROM (SELECT range::INTEGER AS mob FROM range(1, 10)) LEFT JOIN paired USING (mob)
GROUP BY mob
