-- uses: gold_labels, gold_features
WITH decisions AS (
    SELECT loan_id, label, snapshot_date AS label_date, (snapshot_date - INTERVAL 6 MONTH)::DATE AS decision_date,
        trim(lower(customer_id), ' ') AS borrower
    FROM gold_labels
)
SELECT d.* EXCLUDE (borrower), f.*
FROM decisions d
JOIN gold_features f ON f.customer_id = d.borrower
WHERE f.snapshot_date = (
    SELECT max(snapshot_date) FROM gold_features WHERE customer_id = d.borrower AND snapshot_date <= d.decision_date)
