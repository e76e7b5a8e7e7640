WITH loans AS (
    SELECT loan_id, min(trim(lower(customer_id), ' ')) AS borrower, min(loan_start_date) AS start
    FROM loan_daily
    WHERE loan_id IS NOT NULL
    GROUP BY loan_id
    HAVING borrower IS NOT NULL AND start IS NOT NULL
)
SELECT loan_id, borrower AS customer_id, start AS loan_start_date, count(snapshot_date) AS click_rows,
    count(DISTINCT date_trunc('month', snapshot_date))::INTEGER AS active_months, avg(COLUMNS('^fe_.*')) AS "\0_mean"
FROM loans
LEFT JOIN clickstream c ON trim(lower(c.customer_id), ' ') = borrower
    AND snapshot_date >= start - INTERVAL 6 MONTH AND snapshot_date < start
GROUP BY loan_id, borrower, start
