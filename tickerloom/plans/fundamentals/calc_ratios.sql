SELECT company_id, period_year, period_month, date_of_publish,
       current_assets / nullif(short_term_debt, 0) AS current_ratio,
       gross_debt / nullif(equity, 0) AS debt_to_equity,
       gross_debt / nullif(fixed_assets + current_assets, 0) AS debt_to_assets,
       gross_debt / nullif(ebitda_ttm, 0) AS debt_to_ebitda,
       net_income_ttm / nullif(revenue_ttm, 0) AS net_income_margin_ttm,
       net_income_q / nullif(revenue_q, 0) AS net_income_margin_q,
       net_income_c / nullif(revenue_c, 0) AS net_income_margin_c,
       gross_profit_ttm / nullif(revenue_ttm, 0) AS gross_profit_margin_ttm,
       gross_profit_q / nullif(revenue_q, 0) AS gross_profit_margin_q,
       gross_profit_c / nullif(revenue_c, 0) AS gross_profit_margin_c,
       operating_profit_ttm / nullif(revenue_ttm, 0) AS operating_margin_ttm,
       operating_profit_q / nullif(revenue_q, 0) AS operating_margin_q,
       operating_profit_c / nullif(revenue_c, 0) AS operating_margin_c,
       net_income_ttm / nullif(equity, 0) AS roe_ttm,
       net_income_q / nullif(equity, 0) AS roe_q,
       net_income_ttm / nullif(fixed_assets + current_assets, 0) AS roa_ttm,
       net_income_q / nullif(fixed_assets + current_assets, 0) AS roa_q,
       operating_profit_ttm * (1 - effective_tax_rate_ttm) / nullif(gross_debt + equity, 0)
           AS roic_ttm,
       revenue_ttm / nullif(fixed_assets + current_assets, 0) AS asset_turnover,
       revenue_ttm / nullif(lag(revenue_ttm, 4) OVER w, 0) - 1 AS revenue_growth_ttm_yoy,
       revenue_q / nullif(lag(revenue_q, 4) OVER w, 0) - 1 AS revenue_growth_q_yoy,
       revenue_q / nullif(lag(revenue_q) OVER w, 0) - 1 AS revenue_growth_q_qoq,
       net_income_ttm / nullif(lag(net_income_ttm, 4) OVER w, 0) - 1 AS net_income_growth_ttm_yoy,
       net_income_q / nullif(lag(net_income_q, 4) OVER w, 0) - 1 AS net_income_growth_q_yoy,
       net_income_q / nullif(lag(net_income_q) OVER w, 0) - 1 AS net_income_growth_q_qoq,
       eps_ttm / nullif(lag(eps_ttm, 4) OVER w, 0) - 1 AS eps_growth_ttm_yoy,
       eps_q / nullif(lag(eps_q, 4) OVER w, 0) - 1 AS eps_growth_q_yoy,
       eps_q / nullif(lag(eps_q) OVER w, 0) - 1 AS eps_growth_q_qoq
FROM financial
WINDOW w AS (PARTITION BY company_id ORDER BY period_year, period_month)
