-- The exact counts that approx_feed_distincts estimates.
SELECT fetched_at::DATE AS fetch_date, count(*) AS cells, count(DISTINCT ticker) AS tickers,
       count(DISTINCT (ticker, date)) AS ticker_days
FROM price_feed
WHERE ticker IS NOT NULL AND date IS NOT NULL AND isfinite(value)
GROUP BY ALL
