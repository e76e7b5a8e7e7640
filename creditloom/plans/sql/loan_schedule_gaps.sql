-- uses: reporting_months
WITH loans AS (
    SELECT loan_id, min(loan_start_date) AS start, max(tenure) AS tenure FROM loan_daily WHERE loan_id IS NOT NULL GROUP BY ALL
), expected AS (
    SELECT loan_id, snapshot_date, date_diff('month', start, snapshot_date)::INTEGER AS installment_num
    FROM loans JOIN reporting_months ON date_diff('month', start, snapshot_date) BETWEEN 0 AND tenure
)
SELECT *, NOT EXISTS (FROM loan_daily WHERE loan_id = e.loan_id AND snapshot_date > e.snapshot_date) AS is_trailing
FROM expected e ANTI JOIN loan_daily USING (loan_id, snapshot_date)
