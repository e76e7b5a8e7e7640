-- uses: analysis_numbers
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS pair_rows,
    if(min(a.value + 0 * b.value) < max(a.value + 0 * b.value) AND min(b.value + 0 * a.value) < max(b.value + 0 * a.value),
        corr(a.value, b.value), NULL) AS correlation
FROM analysis_numbers a JOIN analysis_numbers b ON a.row_id = b.row_id AND a.column_name < b.column_name
GROUP BY a.column_name, b.column_name
