-- uses: monthly_reports
WITH reports AS (
    SELECT loan_id, installment_num AS mob, dpd,
        date_trunc('month', min(loan_start_date) OVER (PARTITION BY loan_id))::DATE AS vintage
    FROM monthly_reports
    WHERE loan_id IS NOT NULL AND loan_start_date IS NOT NULL AND installment_num IS NOT NULL
)
SELECT p.vintage, p.mob, count(DISTINCT loan_id) AS cohort_loans,
    count(DISTINCT loan_id) FILTER (r.mob = p.mob) AS observed_loans,
    count(DISTINCT loan_id) FILTER (r.mob <= p.mob AND dpd >= 30) AS ever_bad_loans,
    ever_bad_loans / cohort_loans AS cumulative_bad_rate
FROM (SELECT DISTINCT vintage, mob FROM reports) p JOIN reports r ON r.vintage = p.vintage
GROUP BY p.vintage, p.mob
