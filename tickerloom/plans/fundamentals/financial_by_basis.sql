SELECT * FROM (
    SELECT company_id, period_year, period_month,
           unnest(['revenue', 'gross_profit', 'operating_profit', 'ebitda', 'net_income', 'eps'])
               AS item,
           unnest([revenue_c, gross_profit_c, operating_profit_c, ebitda_c, net_income_c, eps_c])
               AS value_c,
           unnest([revenue_q, gross_profit_q, operating_profit_q, ebitda_q, net_income_q, eps_q])
               AS value_q,
           unnest([revenue_ttm, gross_profit_ttm, operating_profit_ttm, ebitda_ttm, net_income_ttm,
                   eps_ttm]) AS value_ttm
    FROM financial
)
WHERE coalesce(value_c, value_q, value_ttm) IS NOT NULL
