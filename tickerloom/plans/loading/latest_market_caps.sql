-- Per ticker and date, the market cap that arrived last.
SELECT hgdg_hs_kodu || '.IS' AS ticker, hgdg_tarih AS date,
       CASE WHEN isfinite(pd) THEN pd END AS market_cap
FROM market_cap_feed
WHERE hgdg_tarih IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hgdg_hs_kodu, hgdg_tarih ORDER BY line_id DESC) = 1
