-- uses: labelled_features
SELECT occupation, credit_mix, payment_of_min_amount, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
    count(*) FILTER (label = 1) AS bad_rows, avg(label) AS bad_rate
FROM labelled_features
GROUP BY CUBE (occupation, credit_mix, payment_of_min_amount)
HAVING count(*) > 0
