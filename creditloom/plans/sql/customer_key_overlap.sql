-- uses: reporting_months
WITH applicants AS (
    SELECT DISTINCT snapshot_date, trim(lower(nullif(customer_id, '')), ' ') AS id FROM customer_attributes
), visitors AS (
    SELECT DISTINCT snapshot_date, trim(lower(nullif(customer_id, '')), ' ') AS id FROM clickstream
), shared AS (
    FROM applicants INTERSECT FROM visitors
)
SELECT snapshot_date,
    (SELECT count(*) FROM applicants WHERE snapshot_date = m.snapshot_date) AS attribute_ids,
    (SELECT count(*) FROM visitors WHERE snapshot_date = m.snapshot_date) AS clickstream_ids,
    (SELECT count(*) FROM shared WHERE snapshot_date = m.snapshot_date) AS shared_ids
FROM reporting_months m
