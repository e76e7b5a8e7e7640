-- Every loan row, with amounts as 32-bit floats (0 if missing) and the arrears that follow from them.
WITH booked AS (
    SELECT * REPLACE (
        if(loan_amt IS NULL OR isnan(loan_amt), 0, loan_amt)::FLOAT AS loan_amt,
        if(due_amt IS NULL OR isnan(due_amt), 0, due_amt)::FLOAT AS due_amt,
        if(paid_amt IS NULL OR isnan(paid_amt), 0, paid_amt)::FLOAT AS paid_amt,
        if(overdue_amt IS NULL OR isnan(overdue_amt), 0, overdue_amt)::FLOAT AS overdue_amt,
        if(balance IS NULL OR isnan(balance), 0, balance)::FLOAT AS balance)
    FROM loan_daily
), counted AS (
    SELECT *, if(overdue_amt > 0 AND due_amt > 0, ceil(overdue_amt::DOUBLE / due_amt::DOUBLE), 0)::INTEGER AS missed
    FROM booked
)
SELECT *, (snapshot_date - (snapshot_date - to_months(missed))::DATE)::INTEGER AS dpd
FROM counted
