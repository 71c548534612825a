SELECT company_id, period_year, period_month,
       x['operating_profit'] + x['depreciation'] AS ebitda_simple,
       x['gross_profit'] - abs(x['marketing']) - abs(x['admin']) - abs(x['research'])
           + x['depreciation'] AS ebitda_full,
       x['loan1'] + x['loan2'] AS gross_debt_simple,
       gross_debt_simple + x['loan3'] + x['loan4'] + x['loan5'] AS gross_debt_full,
       gross_debt_simple - x['cash_and_cash_equivalents'] AS net_debt_simple,
       gross_debt_full - x['cash_and_cash_equivalents'] - x['investments'] AS net_debt_full
FROM (${statement_items}) WHERE x IS NOT NULL
