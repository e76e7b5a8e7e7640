-- uses: loan_months, roll_rates
WITH RECURSIVE states AS (
    SELECT range::INTEGER AS state FROM range(5)
), moves AS (
    SELECT from_state, to_state, sum(loans) / sum(sum(loans)) OVER (PARTITION BY from_state) AS share
    FROM roll_rates GROUP BY from_state, to_state
    UNION ALL
    SELECT state, state, (state NOT IN (SELECT from_state FROM roll_rates))::DOUBLE FROM states
), projected AS (
    SELECT 0 AS step, state,
        (SELECT count(*) FROM loan_months WHERE state = states.state AND snapshot_date = DATE '2024-12-01')::DOUBLE AS expected_loans
    FROM states
    UNION ALL
    SELECT step + 1, to_state, sum(expected_loans * share)
    FROM projected JOIN moves ON from_state = state
    WHERE step < 12
    GROUP BY step, to_state
)
SELECT * FROM projected
