WITH closes AS (
    SELECT DISTINCT ticker, date, true AS priced FROM price_feed
    WHERE field = 'Close' AND isfinite(value)
), caps AS (
    SELECT DISTINCT hgdg_hs_kodu || '.IS' AS ticker, hgdg_tarih AS date, true AS capped
    FROM market_cap_feed WHERE isfinite(pd)
)
SELECT ticker, count(*) FILTER (priced AND capped) AS both_days,
       count(*) FILTER (capped IS NULL) AS price_only_days,
       count(*) FILTER (priced IS NULL) AS cap_only_days,
       min(date) AS first_date, max(date) AS last_date
FROM closes FULL JOIN caps USING (ticker, date)
WHERE ticker IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
