-- uses: analysis_features
-- One row per analysis row and numeric column, with null for a value that is missing or not finite.
SELECT row_id, column_name, if(isfinite(number), number, NULL) AS value
FROM (SELECT row_number() OVER () AS row_id, COLUMNS(* EXCLUDE (customer_id, snapshot_date))::DOUBLE AS "\0" FROM analysis_features)
UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
