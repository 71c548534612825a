WITH items AS (${statement_items}),
cumulative AS (
    SELECT company_id, period_year, period_month, item,
           CASE item WHEN 'ebitda'
               THEN x['gross_profit'] - abs(x['marketing']) - abs(x['admin']) - abs(x['research'])
                    + x['depreciation']
               ELSE x[item] END AS c
    FROM items, unnest(['revenue', 'gross_profit', 'operating_profit', 'ebitda', 'net_income',
                        'tax', 'pretax', 'eps', 'dividend']) AS flows(item)
)
SELECT company_id, period_year, period_month, NULL::DATE AS date_of_publish,
       ttm['revenue'] AS revenue_ttm, ttm['gross_profit'] AS gross_profit_ttm,
       ttm['operating_profit'] AS operating_profit_ttm, ttm['ebitda'] AS ebitda_ttm,
       ttm['net_income'] AS net_income_ttm,
       q['revenue'] AS revenue_q, q['gross_profit'] AS gross_profit_q,
       q['operating_profit'] AS operating_profit_q, q['ebitda'] AS ebitda_q,
       q['net_income'] AS net_income_q,
       c['revenue'] AS revenue_c, c['gross_profit'] AS gross_profit_c,
       c['operating_profit'] AS operating_profit_c, c['ebitda'] AS ebitda_c,
       c['net_income'] AS net_income_c,
       ttm['tax'] + ttm['pretax'] AS effective_tax_rate_ttm,
       x['cash_and_cash_equivalents'] AS cash_and_cash_equivalents,
       x['current_assets'] AS current_assets,
       x['total_assets'] - x['current_assets'] AS fixed_assets,
       x['long_term_debt'] AS long_term_debt, x['short_term_debt'] AS short_term_debt,
       x['loan1'] + x['loan2'] + x['loan3'] + x['loan4'] + x['loan5'] AS gross_debt,
       gross_debt - x['cash_and_cash_equivalents'] - x['investments'] AS net_debt,
       x['equity'] AS equity, c['eps'] AS eps_c, q['eps'] AS eps_q, ttm['eps'] AS eps_ttm,
       -ttm['dividend'] AS dividend_ttm
FROM items
JOIN (${quarterly_and_trailing}) USING (company_id, period_year, period_month)
