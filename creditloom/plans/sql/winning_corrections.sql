SELECT *, count(DISTINCT correction_id) OVER (PARTITION BY loan_id, snapshot_date) AS versions
FROM loan_corrections
QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY received_at DESC, correction_id DESC) = 1
