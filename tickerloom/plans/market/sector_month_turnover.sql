SELECT sector, date_trunc('month', date)::DATE AS month_start,
       count(DISTINCT company_id) AS companies, count(DISTINCT date) AS trading_days,
       count(*) AS price_rows, sum(close * volume) AS total_turnover,
       avg(close * volume) AS mean_turnover, max(close * volume) AS max_turnover
FROM price JOIN company USING (company_id)
WHERE close IS NOT NULL AND volume > 0
GROUP BY ALL
HAVING total_turnover > 1e8
