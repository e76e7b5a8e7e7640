-- uses: labelled_features
-- One row per labelled row and numeric feature.
SELECT feature, label::INTEGER AS label, value
FROM (
    SELECT COLUMNS(* EXCLUDE (loan_id, label_date, decision_date, customer_id, snapshot_date, occupation, type_of_loan,
        credit_mix, payment_of_min_amount, payment_behaviour, loan_types))::DOUBLE AS "\0"
    FROM labelled_features
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE label)))
