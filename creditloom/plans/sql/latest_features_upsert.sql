-- uses: gold_features
SELECT customer_id, snapshot_date, age, interest_rate, debt_to_income_ratio, emi_to_income_ratio, occupation, credit_mix
FROM gold_features
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC, age DESC, interest_rate DESC,
    debt_to_income_ratio DESC, emi_to_income_ratio DESC, occupation DESC, credit_mix DESC) = 1
