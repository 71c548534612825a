WITH panel AS (
    SELECT *, close * volume / nullif(market_cap, 0) AS rate,
           sum(volume) OVER own // nullif(count(volume) OVER own, 0) AS mean_volume,
           median(rate) OVER () AS median_rate
    FROM price
    WINDOW own AS (PARTITION BY company_id)
)
SELECT company_id, date, coalesce(sector, 'Unknown') AS sector,
       coalesce(p.volume, mean_volume)::BIGINT AS volume,
       coalesce(rate, median_rate) AS turnover_rate,
       p.volume IS NULL AND mean_volume IS NOT NULL AS volume_filled,
       rate IS NULL AND median_rate IS NOT NULL AS rate_filled
FROM panel p LEFT JOIN company USING (company_id)
