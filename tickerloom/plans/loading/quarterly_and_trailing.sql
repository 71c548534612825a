-- From the rows of "cumulative", one per period and item, maps of each item on the three bases.
WITH quarterly AS (
    SELECT *, CASE WHEN period_month = 3 THEN c ELSE c - lag(c) OVER same_year END AS q
    FROM cumulative
    WINDOW same_year AS (PARTITION BY company_id, item, period_year ORDER BY period_month)
), yearly AS (
    SELECT *, CASE WHEN count(q) OVER last_four = 4 THEN sum(q) OVER last_four END AS ttm
    FROM quarterly
    WINDOW last_four AS (
        PARTITION BY company_id, item ORDER BY period_year, period_month ROWS 3 PRECEDING
    )
)
SELECT company_id, period_year, period_month,
       map_from_entries(list((item, c))) AS c,
       map_from_entries(list((item, q))) AS q,
       map_from_entries(list((item, ttm))) AS ttm
FROM yearly GROUP BY ALL
