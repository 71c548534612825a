SELECT m.company_id, month_end, count(price_id) AS price_days, avg(close) AS mean_close,
       avg(volume) AS mean_volume, avg(market_cap) AS mean_market_cap
FROM (SELECT DISTINCT company_id, last_day(date) AS month_end FROM (${company_days})) m
LEFT JOIN price p ON p.company_id = m.company_id AND last_day(p.date) = month_end
GROUP BY ALL
