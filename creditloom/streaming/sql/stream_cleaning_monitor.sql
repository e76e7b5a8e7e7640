WITH texts AS (
    SELECT date_trunc('month', snapshot_date)::DATE AS report_month, column_name, nullif(delivered, '') AS text,
        nullif(regexp_extract(delivered, '-?[0-9]+\.?[0-9]*'), '') AS found
    FROM customer_financials UNPIVOT INCLUDE NULLS (delivered FOR column_name IN (
        annual_income, monthly_inhand_salary, num_bank_accounts, num_credit_card, interest_rate, num_of_loan,
        delay_from_due_date, num_of_delayed_payment, changed_credit_limit, num_credit_inquiries, outstanding_debt,
        credit_utilization_ratio, total_emi_per_month, amount_invested_monthly, monthly_balance))
    WHERE snapshot_date IS NOT NULL
)
SELECT report_month, column_name, count(*) AS row_count, count(*) FILTER (text IS NULL) AS missing_rows,
    count(*) FILTER (text IS NOT NULL AND found IS NULL) AS unreadable_rows, count(*) FILTER (found <> text) AS decorated_rows,
    min(found::FLOAT) AS min_value, max(found::FLOAT) AS max_value
FROM texts
GROUP BY ALL
