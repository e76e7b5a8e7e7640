-- uses: logged_features
SELECT *
    EXCLUDE (annual_income, monthly_inhand_salary, outstanding_debt, total_emi_per_month, amount_invested_monthly,
        monthly_balance, monthly_inhand_salary_log)
    REPLACE (
        if(occupation = 'na', 'unknown', occupation) AS occupation,
        if(credit_mix = 'na', 'unknown', credit_mix) AS credit_mix,
        if(payment_of_min_amount IN ('na', 'nm'), 'unknown', payment_of_min_amount) AS payment_of_min_amount,
        coalesce(loan_types, []) AS loan_types),
    ln(monthly_balance::DOUBLE - min(monthly_balance) OVER (PARTITION BY snapshot_date) + 2) AS monthly_balance_log,
    if(annual_income > 0, outstanding_debt::DOUBLE / annual_income, 0) AS debt_to_income_ratio,
    if(monthly_inhand_salary > 0, total_emi_per_month::DOUBLE / monthly_inhand_salary, 0) AS emi_to_income_ratio,
    if(monthly_inhand_salary > 0, amount_invested_monthly::DOUBLE / monthly_inhand_salary, 0) AS invest_to_income_ratio,
    if(num_of_loan > 0, num_credit_inquiries::DOUBLE / num_of_loan, 0) AS credit_inquiry_to_loan_ratio,
    (occupation = 'employed')::INTEGER AS is_employed
FROM logged_features
