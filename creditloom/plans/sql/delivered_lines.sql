-- The non-empty lines of every file with its header. Data lines that are well-formed have their unquoted fields.
WITH numbered AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM (SELECT file_id, regexp_split_to_array(content, '\r?\n') AS lines FROM extract_files)
), headed AS (
    SELECT *, string_split(lower(first_value(line) OVER file), ',') AS header, row_number() OVER file > 1 AS is_data,
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM numbered
    WHERE line <> ''
    WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
)
SELECT file_id, line_no, header, is_data,
    CASE WHEN is_data AND array_to_string(raw, ',') = line AND len(raw) = len(header)
        THEN list_transform(raw, lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) END AS fields
FROM headed
