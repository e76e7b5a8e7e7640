-- uses: silver_features
SELECT column_name, distinct_values
FROM (
    SELECT count(DISTINCT COLUMNS('^(customer_id|snapshot_date|occupation|type_of_loan|credit_mix|payment_.*)$')) AS "\0"
    FROM silver_features
) UNPIVOT (distinct_values FOR column_name IN (COLUMNS(*)))
