-- uses: reporting_months
WITH landed AS (
    SELECT 'attributes' AS source, snapshot_date, customer_id,
        [*COLUMNS(* EXCLUDE snapshot_date)] AS texts, []::INTEGER[] AS numbers
    FROM customer_attributes
    UNION ALL
    SELECT 'financials', snapshot_date, customer_id, [*COLUMNS(* EXCLUDE snapshot_date)], [] FROM customer_financials
    UNION ALL
    SELECT 'clickstream', snapshot_date, customer_id, [customer_id], [*COLUMNS('^fe_')] FROM clickstream
), totals AS (
    SELECT source, snapshot_date, count(*) AS row_count, count(DISTINCT nullif(customer_id, '')) AS customer_ids,
        sum(1 + len(list_filter(texts, lambda t: t <> '')) + list_count(numbers)) AS filled_cells,
        sum(list_sum(list_transform(texts, lambda t: length(t)))) AS text_chars
    FROM landed
    GROUP BY ALL
)
SELECT source, snapshot_date, coalesce(COLUMNS('row_count|customer_ids|filled_cells|text_chars'), 0)::BIGINT AS "\0"
FROM (SELECT unnest(['attributes', 'financials', 'clickstream']) AS source, snapshot_date FROM reporting_months)
LEFT JOIN totals USING (source, snapshot_date)
