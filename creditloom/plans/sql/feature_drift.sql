-- uses: gold_features
WITH numbers AS (
    SELECT feature, if(snapshot_date < DATE '2023-07-01', NULL, snapshot_date) AS period, value
    FROM (
        SELECT snapshot_date, COLUMNS(* EXCLUDE (customer_id, snapshot_date, occupation, type_of_loan, credit_mix,
            payment_of_min_amount, payment_behaviour, loan_types))::DOUBLE AS "\0"
        FROM gold_features
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE snapshot_date)))
), cuts AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM numbers WHERE period IS NULL AND value IS NOT NULL GROUP BY ALL)
), binned AS (
    SELECT feature, period, cuts IS NOT NULL AS has_cuts, count(*) AS row_count,
        list(if(value IS NULL, 10, len(list_filter(cuts, lambda cut: cut < value)))) AS bins
    FROM numbers LEFT JOIN cuts USING (feature)
    GROUP BY 1, 2, 3
), shares AS (
    SELECT feature, period, has_cuts, row_count, bin, (len(list_filter(bins, lambda b: b = bin)) + 0.5) / (row_count + 5.5) AS share
    FROM (SELECT *, unnest(range(11)) AS bin FROM binned)
)
SELECT m.feature, m.period AS snapshot_date, m.row_count, sum((m.share - b.share) * ln(m.share / b.share)) FILTER (m.has_cuts) AS psi
FROM shares m LEFT JOIN (FROM shares WHERE period IS NULL) b USING (feature, bin)
WHERE m.period IS NOT NULL
GROUP BY ALL
