-- uses: delivered_lines
WITH picked AS (
    SELECT file_id, line_no,
        list_transform(['loan_id', 'customer_id', 'loan_start_date', 'snapshot_date', 'tenure', 'installment_num',
            'loan_amt', 'due_amt', 'paid_amt', 'overdue_amt', 'balance'], lambda name: list_position(header, name)) AS places,
        list_transform(places, lambda place: fields[place]) AS texts
    FROM delivered_lines JOIN extract_files USING (file_id)
    WHERE feed = 'loans' AND fields IS NOT NULL
), parsed AS (
    SELECT *,
        list_transform(texts[3:4], lambda t: if(regexp_full_match(t, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *'),
            try_cast(t AS DATE), NULL)) AS dates,
        list_transform(texts[5:11], lambda t: if(regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
            try_cast(t AS DOUBLE), NULL)) AS numbers,
        list_transform(numbers[1:2], lambda x: try_cast(trunc(x) AS INTEGER)) AS counts,
        list_transform(numbers[3:7], lambda x: if(isfinite(x), try_cast(x AS FLOAT), NULL)) AS amounts
    FROM picked
    WHERE list_count(places) = 11
)
SELECT file_id, line_no, texts[1] AS loan_id, texts[2] AS customer_id, dates[1] AS loan_start_date,
    counts[1] AS tenure, counts[2] AS installment_num, amounts[1] AS loan_amt, amounts[2] AS due_amt,
    amounts[3] AS paid_amt, amounts[4] AS overdue_amt, amounts[5] AS balance, dates[2] AS snapshot_date,
    (list_count(texts[3:11]) - list_count(dates) - list_count(counts) - list_count(amounts))::INTEGER AS bad_values
FROM parsed
