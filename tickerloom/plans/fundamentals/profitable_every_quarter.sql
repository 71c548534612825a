SELECT company_id, period_year, sum(net_income_q) AS net_income,
       first(period_month ORDER BY net_income_q, period_month) AS weakest_month
FROM financial
WHERE period_month IN (3, 6, 9, 12) AND net_income_q > 0
GROUP BY ALL
HAVING count(DISTINCT period_month) = 4
