-- uses: reporting_months
-- The three customer sources joined per month, with their values still as delivered.
SELECT trim(lower(nullif(a.customer_id, '')), ' ') AS customer_id, a.snapshot_date, a.age, a.occupation,
    f.* EXCLUDE (customer_id, snapshot_date), c.* EXCLUDE (customer_id, snapshot_date)
FROM customer_attributes a
LEFT JOIN customer_financials f ON f.snapshot_date = a.snapshot_date
    AND trim(lower(nullif(f.customer_id, '')), ' ') = trim(lower(nullif(a.customer_id, '')), ' ')
LEFT JOIN clickstream c ON c.snapshot_date = a.snapshot_date
    AND trim(lower(nullif(c.customer_id, '')), ' ') = trim(lower(nullif(a.customer_id, '')), ' ')
WHERE a.snapshot_date IN (SELECT snapshot_date FROM reporting_months)
