-- uses: delivered_lines, reporting_months
WITH spelled AS (
    SELECT feed, header, fields, trim(fields[list_position(header, 'snapshot_date')], ' ') AS spelling
    FROM delivered_lines JOIN extract_files USING (file_id)
    WHERE is_data
), dated AS (
    SELECT *, regexp_replace(spelling, '^([0-9]{2})/([0-9]{2})/([0-9]{4})$', '\3-\2-\1') AS iso,
        if(regexp_full_match(iso, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND iso >= '0001', try_cast(iso AS DATE), NULL) AS day
    FROM spelled
), judged AS (
    SELECT *, CASE
        WHEN fields IS NULL THEN 'malformed'
        WHEN spelling IS NULL THEN 'no_date'
        WHEN day IS NULL THEN 'unreadable_date'
        WHEN day IN (FROM reporting_months) THEN 'landed'
        ELSE 'off_schedule' END AS outcome
    FROM dated
)
SELECT feed, outcome, day AS snapshot_date, count(*) AS line_count,
    count(*) FILTER (day IS NOT NULL AND iso <> spelling) AS second_format_lines,
    sum(if(outcome = 'landed',
        list_count(list_transform(list_distinct(header), lambda name: fields[list_position(header, name)])), 0
    ))::BIGINT AS filled_values
FROM judged
GROUP BY ALL
