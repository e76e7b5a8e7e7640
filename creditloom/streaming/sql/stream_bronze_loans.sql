SELECT if(day(snapshot_date) = 1, snapshot_date, NULL) AS snapshot_date, count(*) AS row_count,
    count(DISTINCT nullif(loan_id, '')) AS loans, coalesce(sum(balance) FILTER (NOT isnan(balance)), 0) AS balance_sum
FROM loan_daily
GROUP BY 1
