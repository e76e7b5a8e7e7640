-- uses: winning_corrections
SELECT loan_id, customer_id, loan_start_date, tenure, installment_num,
    CASE WHEN NOT isnan(COLUMNS('^(.*_amt|balance)$')) THEN COLUMNS('^(.*_amt|balance)$') END AS "\0", snapshot_date, correction_id
FROM (
    SELECT * FROM loan_daily ANTI JOIN winning_corrections USING (loan_id, snapshot_date)
    UNION ALL BY NAME
    SELECT * FROM winning_corrections WHERE NOT is_deleted
)
