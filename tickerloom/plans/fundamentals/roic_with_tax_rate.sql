WITH items AS (
    SELECT * FROM (${statement_items}) WHERE x IS NOT NULL
), cumulative AS (
    SELECT company_id, period_year, period_month, item, x[item] AS c
    FROM items, unnest(['tax', 'pretax', 'operating_profit']) AS wanted(item)
)
SELECT company_id, period_year, period_month,
       -ttm['tax'] / nullif(ttm['pretax'], 0) AS tax_rate_ttm,
       x['equity'] + x['loan1'] + x['loan2'] + x['loan3'] + x['loan4'] + x['loan5']
           AS invested_capital,
       ttm['operating_profit'] * (1 - tax_rate_ttm) / nullif(invested_capital, 0) AS roic_ttm
FROM items JOIN (${quarterly_and_trailing}) USING (company_id, period_year, period_month)
