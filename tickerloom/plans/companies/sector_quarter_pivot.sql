SELECT sector, grouping(sector) = 1 AS is_total,
       avg(revenue_q) FILTER (period_month = 3) AS mean_3,
       max(revenue_q) FILTER (period_month = 3) AS max_3,
       avg(revenue_q) FILTER (period_month = 6) AS mean_6,
       max(revenue_q) FILTER (period_month = 6) AS max_6,
       avg(revenue_q) FILTER (period_month = 9) AS mean_9,
       max(revenue_q) FILTER (period_month = 9) AS max_9,
       avg(revenue_q) FILTER (period_month = 12) AS mean_12,
       max(revenue_q) FILTER (period_month = 12) AS max_12,
       avg(revenue_q) AS mean_all, max(revenue_q) AS max_all
FROM financial JOIN company USING (company_id)
WHERE period_month IN (3, 6, 9, 12) AND revenue_q IS NOT NULL
GROUP BY ROLLUP (sector)
