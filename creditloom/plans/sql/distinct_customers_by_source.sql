-- uses: reporting_months
WITH ids AS (
    SELECT 'attributes' AS source, snapshot_date, nullif(customer_id, '') AS id FROM customer_attributes
    UNION ALL SELECT 'financials', snapshot_date, nullif(customer_id, '') FROM customer_financials
    UNION ALL SELECT 'clickstream', snapshot_date, nullif(customer_id, '') FROM clickstream
)
SELECT source, snapshot_date,
    count(DISTINCT [id]) FILTER (ids.source IS NOT NULL) AS raw_ids,
    count(DISTINCT [trim(lower(id), ' ')]) FILTER (ids.source IS NOT NULL) AS normalized_ids
FROM (SELECT unnest(['attributes', 'financials', 'clickstream']) AS source, snapshot_date FROM reporting_months)
LEFT JOIN ids USING (source, snapshot_date)
GROUP BY ALL
