WITH cells AS (
    SELECT fetch_id, date, ticker, field, if(isnan(value), NULL, value) AS value FROM price_feed
)
SELECT *, 'date_missing' AS rule_name FROM cells WHERE date IS NULL
UNION ALL SELECT *, 'ticker_missing' FROM cells WHERE ticker IS NULL
UNION ALL SELECT *, 'ticker_unknown' FROM cells
    WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM company)
UNION ALL SELECT *, 'field_unknown' FROM cells
    WHERE field IS NULL OR field NOT IN ('Open', 'High', 'Low', 'Close', 'Volume')
UNION ALL SELECT *, 'negative_value' FROM cells WHERE value < 0
