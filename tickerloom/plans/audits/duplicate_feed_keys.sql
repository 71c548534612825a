SELECT *, count(*) AS copies
FROM (
    SELECT 'price_feed' AS feed, fetch_id, ticker AS code, date, field AS label
    FROM price_feed WHERE ticker IS NOT NULL AND date IS NOT NULL AND field IS NOT NULL
    UNION ALL
    SELECT 'market_cap_feed', NULL, hgdg_hs_kodu, hgdg_tarih, NULL
    FROM market_cap_feed WHERE hgdg_hs_kodu IS NOT NULL AND hgdg_tarih IS NOT NULL
    UNION ALL
    SELECT 'statement_feed', NULL, symbol, NULL, financial_item_name_en
    FROM statement_feed WHERE symbol IS NOT NULL AND financial_item_name_en IS NOT NULL
)
GROUP BY ALL
HAVING count(*) > 1
