-- uses: silver_features
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INTEGER AS rank,
    value, count(*) AS row_count
FROM silver_features UNPIVOT (value FOR column_name IN (occupation, type_of_loan, credit_mix, payment_of_min_amount, payment_behaviour))
GROUP BY column_name, value
QUALIFY rank <= 10
