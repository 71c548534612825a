SELECT * FROM (
    SELECT 'portfolio' AS list_name, company_id, ticker,
           (company_id NOT IN (SELECT company_id FROM portfolio)) IS TRUE AS certain
    FROM company ANTI JOIN portfolio USING (company_id)
    UNION ALL
    SELECT 'checked_quotes', company_id, ticker,
           (company_id NOT IN (SELECT company_id FROM checked_quotes)) IS TRUE
    FROM company ANTI JOIN checked_quotes USING (company_id)
)
