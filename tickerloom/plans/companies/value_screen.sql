SELECT company_id, ticker, sector, market_cap, market_cap / nullif(net_income_ttm, 0) AS pe,
       row_number() OVER (ORDER BY pe, market_cap DESC, company_id) AS list_position
FROM company
JOIN (${latest_prices}) USING (company_id)
JOIN (${latest_reports}) USING (company_id)
WHERE pe BETWEEN 5 AND 15 AND sector NOT IN ('Banking', 'Property')
  AND (gross_debt < equity OR regexp_matches(company_name, '[hH][oO][lL][dD][iI][nN][gG]'))
