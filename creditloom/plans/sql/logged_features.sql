-- uses: bound_verdicts
-- The silver rows within all bounds, with the logarithms that need no shift.
SELECT * EXCLUDE (verdicts, failures),
    if(annual_income > -1, ln(1 + annual_income::DOUBLE), NULL) AS annual_income_log,
    if(monthly_inhand_salary > -1, ln(1 + monthly_inhand_salary::DOUBLE), NULL) AS monthly_inhand_salary_log,
    if(outstanding_debt > -1, ln(1 + outstanding_debt::DOUBLE), NULL) AS outstanding_debt_log,
    if(total_emi_per_month > -1, ln(1 + total_emi_per_month::DOUBLE), NULL) AS total_emi_per_month_log,
    if(amount_invested_monthly > -1, ln(1 + amount_invested_monthly::DOUBLE), NULL) AS amount_invested_monthly_log,
    if(num_credit_inquiries > -1, ln(1 + num_credit_inquiries::DOUBLE), NULL) AS num_credit_inquiries_log
FROM bound_verdicts
WHERE failures = 0
