-- uses: monthly_reports
WITH counted AS (
    SELECT *, if(due_amt = 0, 0, ceil(overdue_amt::DOUBLE / due_amt::DOUBLE))::INTEGER AS installments_missed
    FROM monthly_reports
), dated AS (
    SELECT *, if(installments_missed > 0, snapshot_date - to_months(installments_missed), NULL)::DATE AS missed_since
    FROM counted
)
SELECT
    nullif(loan_id, '') AS loan_id, nullif(customer_id, '') AS customer_id, loan_start_date,
    coalesce(tenure, 0) AS tenure, coalesce(installment_num, 0) AS installment_num,
    loan_amt, due_amt, paid_amt, overdue_amt, balance, snapshot_date,
    coalesce(installment_num, 0) AS mob, installments_missed,
    -- Spark's dates begin with year 1.
    if(missed_since >= DATE '0001-01-01', missed_since, NULL) AS first_missed_date,
    if(overdue_amt > 0, snapshot_date - missed_since, 0)::INTEGER AS dpd
FROM dated
