SELECT ticker, date, company_id, file_id, open, close, high, low, volume
FROM (${sheet_bars}) LEFT JOIN company USING (ticker)
QUALIFY file_id = max(file_id) OVER (PARTITION BY ticker, date)
