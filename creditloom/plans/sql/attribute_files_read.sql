-- uses: delivered_lines
SELECT file_id, line_no,
    fields[list_position(header, 'customer_id')] AS customer_id,
    fields[list_position(header, 'name')] AS name,
    fields[list_position(header, 'age')] AS age,
    fields[list_position(header, 'ssn')] AS ssn,
    fields[list_position(header, 'occupation')] AS occupation,
    fields[list_position(header, 'snapshot_date')] AS snapshot_date
FROM delivered_lines JOIN extract_files USING (file_id)
WHERE feed = 'attributes' AND fields IS NOT NULL
