SELECT source, row_id, company_id, event_date,
       row_number() OVER (PARTITION BY company_id ORDER BY event_date NULLS LAST, source, row_id)
           AS event_no,
       ticker, net_income_q, shares
FROM (
    SELECT 'company' AS source, company_id AS row_id, company_id,
           created_at::DATE AS event_date, ticker FROM company
    UNION ALL BY NAME
    SELECT 'financial' AS source, financial_id AS row_id, company_id,
           date_of_publish AS event_date, net_income_q FROM financial
    UNION ALL BY NAME
    SELECT 'portfolio' AS source, portfolio_id AS row_id, company_id,
           date_purchased AS event_date, shares FROM portfolio
)
