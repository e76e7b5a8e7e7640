-- uses: reporting_months, gold_labels, loan_corrections_merge
WITH relabelled AS (
    SELECT snapshot_date, if(overdue_amt::FLOAT > 0 AND due_amt::FLOAT > 0,
        ceil(overdue_amt::FLOAT::DOUBLE / due_amt::FLOAT::DOUBLE), 0)::INTEGER AS missed,
        snapshot_date - (snapshot_date - to_months(missed))::DATE >= 30 AS is_bad
    FROM loan_corrections_merge
    WHERE installment_num = 6
)
SELECT snapshot_date, snapshot_date IN (SELECT snapshot_date FROM loan_corrections) AS rerun,
    (SELECT count(*) FROM gold_labels WHERE snapshot_date = m.snapshot_date) AS labels_before,
    (SELECT count(*) FROM gold_labels WHERE snapshot_date = m.snapshot_date AND label = 1) AS bad_before,
    (SELECT count(*) FROM relabelled WHERE snapshot_date = m.snapshot_date) AS labels_after,
    (SELECT count(*) FROM relabelled WHERE snapshot_date = m.snapshot_date AND is_bad) AS bad_after
FROM reporting_months m
