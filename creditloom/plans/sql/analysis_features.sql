-- uses: logged_features
SELECT * EXCLUDE (occupation, type_of_loan, credit_mix, payment_of_min_amount, payment_behaviour, loan_types),
    ln(monthly_balance::DOUBLE - min(monthly_balance) OVER () + 2) AS monthly_balance_log
FROM logged_features
