-- uses: silver_features
-- Each silver row with whether it passes each outlier bound; null where the value is missing.
SELECT *, MAP {
    'age': age BETWEEN 18 AND 100,
    'interest_rate': interest_rate BETWEEN 0 AND 100,
    'num_bank_accounts': num_bank_accounts BETWEEN 0 AND 50,
    'num_credit_card': num_credit_card BETWEEN 0 AND 50,
    'monthly_balance': monthly_balance BETWEEN -100000 AND 100000,
    'num_of_loan': num_of_loan <= 20,
    'num_of_delayed_payment': num_of_delayed_payment <= 100,
    'num_credit_inquiries': num_credit_inquiries <= 1000,
    'total_emi_per_month': total_emi_per_month < 1e5,
    'amount_invested_monthly': amount_invested_monthly < 1e5,
    'monthly_inhand_salary': monthly_inhand_salary < 1e6,
    'annual_income': annual_income < 1e7,
    'outstanding_debt': outstanding_debt < 1e7
} AS verdicts, len(list_filter(map_values(verdicts), lambda v: v IS NOT TRUE)) AS failures
FROM silver_features
