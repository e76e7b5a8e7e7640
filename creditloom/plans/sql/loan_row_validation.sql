WITH known AS (
    SELECT loan_id, customer_id, loan_start_date, tenure, installment_num, snapshot_date,
        CASE WHEN NOT isnan(COLUMNS('^(.*_amt|balance)$')) THEN COLUMNS('^(.*_amt|balance)$') END AS "\0"
    FROM loan_daily
), checked AS (
    SELECT date_trunc('month', snapshot_date)::DATE AS report_month, list_filter([
        if(loan_id IS NULL OR customer_id IS NULL OR snapshot_date IS NULL, 'missing_key', NULL),
        if(loan_start_date IS NULL OR tenure IS NULL OR installment_num IS NULL
            OR list_count([loan_amt, due_amt, paid_amt, overdue_amt, balance]) < 5, 'missing_value', NULL),
        if(day(snapshot_date) <> 1, 'off_month_start', NULL),
        if(overdue_amt > 0 AND due_amt = 0, 'overdue_without_due', NULL),
        if(loan_amt < 0 OR due_amt < 0 OR paid_amt < 0 OR overdue_amt < 0 OR balance < 0, 'negative_amount', NULL),
        if(installment_num <> date_diff('month', loan_start_date, snapshot_date), 'installment_mismatch', NULL)
    ], lambda rule: rule IS NOT NULL) AS rules
    FROM known
)
SELECT report_month, rule, count(*) AS row_count
FROM (SELECT report_month, unnest(if(len(rules) = 0, ['valid'], rules)) AS rule FROM checked)
GROUP BY ALL
