-- uses: labelled_features
WITH loans AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id,
        CASE WHEN decision_date < DATE '2023-10-01' THEN 'train'
            WHEN decision_date < DATE '2024-01-01' THEN 'validation' ELSE 'test' END AS split,
        ['occupation=' || occupation, 'credit_mix=' || credit_mix, 'payment_of_min_amount=' || payment_of_min_amount,
            'payment_behaviour=' || payment_behaviour] || ['loan_types=' || item FOR item IN loan_types] AS tokens
    FROM labelled_features
), numbers AS (
    SELECT row_id, split,
        age, num_bank_accounts, num_credit_card, interest_rate, num_of_loan, delay_from_due_date,
        num_of_delayed_payment, changed_credit_limit, num_credit_inquiries, credit_utilization_ratio,
        credit_history_age, fe_1, fe_2, fe_3, fe_4, fe_5, fe_6, fe_7, fe_8, fe_9, fe_10, fe_11, fe_12, fe_13, fe_14,
        fe_15, fe_16, fe_17, fe_18, fe_19, fe_20, num_loan_types, annual_income_log, outstanding_debt_log,
        total_emi_per_month_log, amount_invested_monthly_log, num_credit_inquiries_log, monthly_balance_log,
        debt_to_income_ratio, emi_to_income_ratio, invest_to_income_ratio, credit_inquiry_to_loan_ratio, is_employed
    FROM loans
), finite AS (
    SELECT row_id, split, CASE WHEN isfinite(COLUMNS(* EXCLUDE (row_id, split))::DOUBLE)
        THEN COLUMNS(* EXCLUDE (row_id, split))::DOUBLE END
    FROM numbers
), scaled AS (
    SELECT row_id, coalesce(
        (COLUMNS(* EXCLUDE (row_id, split)) - avg(if(split = 'train', COLUMNS(* EXCLUDE (row_id, split)), NULL)) OVER ())
        / nullif(stddev_pop(if(split = 'train', COLUMNS(* EXCLUDE (row_id, split)), NULL)) OVER (), 0), 0)
    FROM finite
), mentions AS (
    SELECT DISTINCT row_id, split, unnest(tokens) AS token FROM loans
), vocabulary AS (
    SELECT token, row_number() OVER (ORDER BY token)::INTEGER AS number
    FROM mentions WHERE split = 'train' GROUP BY token HAVING count(*) >= 10
), encoded AS (
    SELECT row_id, list_sort(list(DISTINCT coalesce(number, 0))) AS categories
    FROM mentions LEFT JOIN vocabulary USING (token) GROUP BY row_id
)
SELECT loan_id, customer_id, decision_date, label, split, categories, scaled.* EXCLUDE (row_id)
FROM loans JOIN encoded USING (row_id) JOIN scaled USING (row_id)
