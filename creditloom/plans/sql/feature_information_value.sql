-- uses: labelled_numbers
WITH cuts AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM labelled_numbers WHERE value IS NOT NULL GROUP BY ALL)
), bins AS (
    SELECT feature, if(value IS NULL, 10, len(list_filter(cuts, lambda cut: cut < value)))::INTEGER AS bin,
        max(value) AS upper_value, count(*) FILTER (label = 0) AS good_rows, count(*) FILTER (label = 1) AS bad_rows
    FROM labelled_numbers LEFT JOIN cuts USING (feature)
    GROUP BY 1, 2
), shares AS (
    SELECT *, (good_rows + 0.5) / nullif(sum(good_rows) OVER (PARTITION BY feature), 0) AS g,
        (bad_rows + 0.5) / nullif(sum(bad_rows) OVER (PARTITION BY feature), 0) AS b
    FROM bins
)
SELECT * EXCLUDE (g, b), ln(g / b) AS woe, sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value
FROM shares
