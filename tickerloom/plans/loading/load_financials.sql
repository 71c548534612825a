SELECT * FROM (${financials_from_feed})
ANTI JOIN financial USING (company_id, period_year, period_month)
