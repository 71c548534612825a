-- Per company and period, a map from each item to the mean of its cells.
SELECT company_id, period_year, period_month,
       map_from_entries(list((item, value)) FILTER (item IS NOT NULL)) AS x
FROM (
    SELECT company_id, period_year, period_month, item, avg(value) AS value
    FROM (${statement_cells}) GROUP BY ALL
)
GROUP BY ALL
