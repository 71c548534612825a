WITH incoming AS (
    SELECT company_id, date, open, close, high, low, volume, market_cap
    FROM (${sheet_bars})
    JOIN company USING (ticker)
    LEFT JOIN (${latest_market_caps}) USING (ticker, date)
    WHERE least(open, close, high, low, mean_volume) >= 0
    QUALIFY file_id = max(file_id) OVER (PARTITION BY ticker, date)
)
${prices_with_outcomes}
