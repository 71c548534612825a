SELECT row_number() OVER (ORDER BY close * volume DESC, date, company_id)::INTEGER AS list_position,
       company_id, ticker, date, close * volume AS turnover
FROM price LEFT JOIN company USING (company_id)
WHERE close * volume IS NOT NULL
QUALIFY list_position <= 10
