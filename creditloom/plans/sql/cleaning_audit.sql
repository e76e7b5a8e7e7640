-- uses: joined_customers
WITH texts AS (
    SELECT snapshot_date, column_name, nullif(delivered, '') AS text
    FROM joined_customers UNPIVOT INCLUDE NULLS (delivered FOR column_name IN (
        age, annual_income, monthly_inhand_salary, num_bank_accounts, num_credit_card, interest_rate, num_of_loan,
        delay_from_due_date, num_of_delayed_payment, changed_credit_limit, num_credit_inquiries, outstanding_debt,
        credit_utilization_ratio, total_emi_per_month, amount_invested_monthly, monthly_balance))
), readings AS (
    SELECT *, try_cast(regexp_extract(text, '-?[0-9]+\.?[0-9]*') AS FLOAT) AS cleaned,
        if(regexp_full_match(text, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'), try_cast(text AS FLOAT), NULL) AS plain
    FROM texts
)
SELECT snapshot_date, column_name,
    count(*) FILTER (text IS NOT NULL AND (plain IS NULL OR plain <> cleaned)) AS cleaned_rows,
    count(*) FILTER (cleaned IS NULL) AS null_rows
FROM readings
GROUP BY ALL
