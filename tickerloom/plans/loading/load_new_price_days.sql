SELECT company_id, date, high_water, open, close, high, low, volume, market_cap
FROM (${prices_from_feeds})
LEFT JOIN (SELECT company_id, max(date) AS high_water FROM price GROUP BY ALL) USING (company_id)
WHERE high_water IS NULL OR date >= high_water
