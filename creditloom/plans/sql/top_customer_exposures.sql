-- uses: monthly_reports
WITH balances AS (
    SELECT snapshot_date, trim(lower(customer_id), ' ') AS customer_id, loan_id, max(balance)::DOUBLE AS balance
    FROM monthly_reports
    WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY 1, 2, 3
), exposures AS (
    SELECT snapshot_date, customer_id, count(*) AS loans, sum(balance) AS exposure FROM balances GROUP BY ALL
)
SELECT snapshot_date, row_number() OVER (PARTITION BY snapshot_date ORDER BY exposure DESC, customer_id)::INTEGER AS rank,
    customer_id, loans, exposure, exposure / nullif(sum(exposure) OVER (PARTITION BY snapshot_date), 0) AS book_share
FROM exposures
QUALIFY rank <= 100
