-- uses: delivered_lines, delivered_files
WITH files AS (
    SELECT file_id, feed, file_date, min(file_id) OVER (PARTITION BY path, content) AS first_file_id FROM delivered_files
)
SELECT file_id, feed, file_date, count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND fields IS NULL) AS malformed_lines,
    count(*) FILTER (fields[list_position(header, 'snapshot_date')] = file_date::VARCHAR) AS on_date_lines, first_file_id
FROM files LEFT JOIN delivered_lines USING (file_id)
GROUP BY file_id, feed, file_date, first_file_id
