-- uses: monthly_reports
WITH loans AS (
    SELECT year(min(loan_start_date))::INTEGER AS start_year, min(installment_num) AS first_seen,
        min(installment_num) FILTER (dpd >= 30) AS first_bad, coalesce(first_bad, max(installment_num)) AS last_at_risk
    FROM monthly_reports
    WHERE loan_id IS NOT NULL AND loan_start_date IS NOT NULL AND installment_num IS NOT NULL
    GROUP BY loan_id
), steps AS (
    SELECT start_year, mob, count(*) AS at_risk, count(*) FILTER (first_bad = mob) AS went_bad,
        count(*) FILTER (first_bad IS NULL AND last_at_risk = mob) AS lost_from_view, went_bad / at_risk AS hazard
    FROM (SELECT start_year, first_seen AS mob FROM loans UNION SELECT start_year, last_at_risk FROM loans)
    JOIN loans USING (start_year)
    WHERE mob BETWEEN first_seen AND last_at_risk
    GROUP BY start_year, mob
)
SELECT *, 1 - product(1 - hazard) OVER (PARTITION BY start_year ORDER BY mob) AS cumulative_bad_rate FROM steps
