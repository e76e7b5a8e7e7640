-- uses: monthly_reports
WITH loans AS (
    SELECT loan_id, min(trim(lower(customer_id), ' ')) AS borrower, min(loan_start_date) AS start,
        min(snapshot_date) FILTER (dpd >= 30) AS first_bad
    FROM monthly_reports
    WHERE loan_id IS NOT NULL
    GROUP BY loan_id
    HAVING borrower IS NOT NULL AND start IS NOT NULL
)
SELECT l.loan_id, l.borrower AS customer_id, l.start AS loan_start_date, count(p.loan_id) AS prior_loans,
    count(*) FILTER (p.first_bad <= l.start) AS prior_bad_loans, (l.start - max(p.start))::INTEGER AS days_since_prior
FROM loans l LEFT JOIN loans p ON p.borrower = l.borrower AND p.start < l.start
GROUP BY l.loan_id, l.borrower, l.start
