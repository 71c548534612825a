SELECT sector, count(*) AS company_months, avg(cap) AS mean_cap
FROM (
    SELECT sector, avg(market_cap) AS cap
    FROM price JOIN company USING (company_id)
    GROUP BY sector, company_id, last_day(date)
    HAVING avg(volume) > 1e6 AND count(market_cap) > 0
)
GROUP BY ALL
