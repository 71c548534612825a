SELECT * FROM (
    SELECT 'price' AS table_name, price_id AS row_id, company_id FROM price
    UNION ALL SELECT 'financial', financial_id, company_id FROM financial
    UNION ALL SELECT 'portfolio', portfolio_id, company_id FROM portfolio
    UNION ALL SELECT 'checked_quotes', check_id, company_id FROM checked_quotes
)
WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM company)
