-- uses: analysis_numbers
WITH complete AS (
    SELECT row_id, column_name, if(count(value) OVER (PARTITION BY row_id) = 38, value, NULL) AS value
    FROM analysis_numbers
    WHERE column_name NOT IN ('annual_income', 'monthly_inhand_salary', 'outstanding_debt', 'total_emi_per_month',
        'amount_invested_monthly', 'monthly_balance', 'monthly_inhand_salary_log')
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value) AS complete_rows,
    if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
FROM complete a JOIN complete b ON a.row_id = b.row_id AND a.column_name < b.column_name
GROUP BY a.column_name, b.column_name
