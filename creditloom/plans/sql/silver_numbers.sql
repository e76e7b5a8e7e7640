-- uses: silver_features
-- One row per silver row and numeric column, with null for a value that is missing or not finite.
SELECT column_name, if(isfinite(number), number, NULL) AS value
FROM (
    SELECT COLUMNS(* EXCLUDE (customer_id, snapshot_date, occupation, type_of_loan, credit_mix, payment_of_min_amount,
        payment_behaviour, loan_types))::DOUBLE AS "\0"
    FROM silver_features
) UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
