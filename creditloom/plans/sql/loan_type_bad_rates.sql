-- uses: labelled_features
SELECT type_a, type_b, count(*) AS row_count, count(*) FILTER (label = 1) AS bad_rows, avg(label) AS bad_rate,
    avg(label) / (SELECT nullif(avg(label), 0) FROM labelled_features) AS lift
FROM labelled_features, unnest(loan_types) AS a(type_a), unnest(loan_types) AS b(type_b)
WHERE type_a <= type_b
GROUP BY type_a, type_b
