-- uses: loan_reports, reporting_months
SELECT * FROM loan_reports SEMI JOIN reporting_months USING (snapshot_date)
