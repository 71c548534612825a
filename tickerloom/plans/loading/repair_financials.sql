WITH fed AS (
    SELECT * FROM (${statement_items})
    WHERE coalesce(x['revenue'], x['gross_profit'], x['operating_profit'], x['net_income'])
          IS NOT NULL
), cumulative AS (
    SELECT company_id, period_year, period_month,
           unnest(['revenue', 'gross_profit', 'operating_profit', 'net_income']) AS item,
           unnest([coalesce(x['revenue'], revenue_c),
                   coalesce(x['gross_profit'], gross_profit_c),
                   coalesce(x['operating_profit'], operating_profit_c),
                   coalesce(x['net_income'], net_income_c)]) AS c
    FROM fed FULL JOIN financial USING (company_id, period_year, period_month)
)
SELECT company_id, period_year, period_month, financial_id IS NOT NULL AS was_stored,
       c['revenue'] AS revenue_c, q['revenue'] AS revenue_q, ttm['revenue'] AS revenue_ttm,
       c['gross_profit'] AS gross_profit_c, q['gross_profit'] AS gross_profit_q,
       ttm['gross_profit'] AS gross_profit_ttm,
       c['operating_profit'] AS operating_profit_c, q['operating_profit'] AS operating_profit_q,
       ttm['operating_profit'] AS operating_profit_ttm,
       c['net_income'] AS net_income_c, q['net_income'] AS net_income_q,
       ttm['net_income'] AS net_income_ttm
FROM fed
JOIN (${quarterly_and_trailing}) USING (company_id, period_year, period_month)
LEFT JOIN financial USING (company_id, period_year, period_month)
