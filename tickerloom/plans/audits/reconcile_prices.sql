WITH fields AS (
    SELECT check_id, company_id, date, price_id,
           unnest(['open', 'close', 'high', 'low', 'volume', 'market_cap']) AS field,
           unnest([c.open, c.close, c.high, c.low, c.volume, c.market_cap]) AS checked,
           unnest([p.open, p.close, p.high, p.low, p.volume, p.market_cap]) AS actual
    FROM checked_quotes c LEFT JOIN price p USING (company_id, date)
)
SELECT check_id, field, company_id, date,
       CASE WHEN isfinite(checked) THEN checked END AS expected, actual,
       CASE WHEN expected > 0 THEN abs(actual - expected) / expected END AS deviation,
       CASE WHEN price_id IS NULL THEN 'missing_row'
            WHEN deviation IS NULL THEN 'not_comparable'
            WHEN deviation < if(field IN ('volume', 'market_cap'), 0.05, 0.01) THEN 'pass'
            ELSE 'fail' END AS status
FROM fields
