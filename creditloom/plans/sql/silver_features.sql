-- uses: joined_customers
WITH extracted AS (
    SELECT
        customer_id, snapshot_date,
        try_cast(trunc(try_cast(regexp_extract(
            COLUMNS('^(age|num_.*|interest_rate|delay_from_due_date)$'), '-?[0-9]+\.?[0-9]*') AS FLOAT)) AS INTEGER) AS "\0",
        try_cast(regexp_extract(
            COLUMNS('^(annual_income|.*month.*|changed_credit_limit|outstanding_debt|credit_utilization_ratio)$'),
            '-?[0-9]+\.?[0-9]*') AS FLOAT) AS "\0",
        (12 * try_cast(regexp_extract(credit_history_age, '([0-9]+)\s+Years', 1) AS DOUBLE)
            + try_cast(regexp_extract(credit_history_age, '([0-9]+)\s+Months', 1) AS DOUBLE))::FLOAT AS credit_history_age,
        coalesce(CASE WHEN regexp_matches(COLUMNS('^(occupation|credit_mix|payment_of_min_amount)$'), '[A-Za-z0-9]')
            THEN trim(lower(COLUMNS('^(occupation|credit_mix|payment_of_min_amount)$')), ' ') END, 'na') AS "\0",
        if(regexp_full_match(trim(lower(payment_behaviour), ' '), '(low|high)_spent_(small|medium|high)_value_payments'),
            trim(lower(payment_behaviour), ' '), 'unknown') AS payment_behaviour,
        nullif(type_of_loan, '') AS type_of_loan,
        list_transform(regexp_split_to_array(lower(nullif(type_of_loan, '')), ',|\s+and\s+'), lambda x: trim(x, ' ')) AS items,
        COLUMNS('^fe_.*')::FLOAT AS "\0"
    FROM joined_customers
), listed AS (
    SELECT *, list_filter(items, lambda x, i: x NOT IN ('', 'not specified') AND list_position(items, x) = i) AS loan_types
    FROM extracted
)
SELECT customer_id, snapshot_date, age, occupation, annual_income, monthly_inhand_salary, num_bank_accounts,
    num_credit_card, interest_rate, num_of_loan, type_of_loan, delay_from_due_date, num_of_delayed_payment,
    changed_credit_limit, num_credit_inquiries, credit_mix, outstanding_debt, credit_utilization_ratio,
    credit_history_age, payment_of_min_amount, total_emi_per_month, amount_invested_monthly, payment_behaviour,
    monthly_balance, COLUMNS('^fe_'), loan_types, coalesce(len(loan_types), 0)::INTEGER AS num_loan_types
FROM listed
