-- Per company and date, the latest acceptable download with its market cap.
WITH bars AS (
    SELECT fetch_id, ticker, date,
           avg(value) FILTER (field = 'Open') AS open,
           avg(value) FILTER (field = 'Close') AS close,
           avg(value) FILTER (field = 'High') AS high,
           avg(value) FILTER (field = 'Low') AS low,
           avg(value) FILTER (field = 'Volume') AS mean_volume
    FROM price_feed
    WHERE date IS NOT NULL AND isfinite(value)
      AND field IN ('Open', 'High', 'Low', 'Close', 'Volume')
    GROUP BY ALL
)
SELECT company_id, date, open, close, high, low,
       TRY_CAST(trunc(mean_volume) AS BIGINT) AS volume, market_cap
FROM bars
JOIN company USING (ticker)
LEFT JOIN (${latest_market_caps}) USING (ticker, date)
WHERE least(open, close, high, low, mean_volume) >= 0
QUALIFY row_number() OVER (PARTITION BY company_id, date ORDER BY fetch_id DESC) = 1
