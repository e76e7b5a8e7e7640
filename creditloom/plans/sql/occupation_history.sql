WITH daily AS (
    SELECT trim(lower(customer_id), ' ') AS customer_id, snapshot_date, min(trim(lower(occupation), ' ')) AS occupation
    FROM customer_attributes
    WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL AND regexp_matches(occupation, '[A-Za-z0-9]')
    GROUP BY 1, 2
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date)
        - row_number() OVER (PARTITION BY customer_id, occupation ORDER BY snapshot_date) AS run
    FROM daily
), versions AS (
    SELECT customer_id, occupation, run, min(snapshot_date) AS valid_from, count(*) AS snapshots FROM runs GROUP BY ALL
)
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    occupation, valid_to IS NULL AS is_current, snapshots
FROM versions
