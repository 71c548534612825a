-- The multiples of a market cap beside a report.
market_cap / nullif(net_income_ttm, 0) AS pe,
market_cap / nullif(equity, 0) AS pb,
market_cap / nullif(revenue_ttm, 0) AS ps,
(market_cap + gross_debt - cash_and_cash_equivalents) / nullif(ebitda_ttm, 0) AS ev_ebitda,
dividend_ttm / nullif(market_cap, 0) AS dividend_yield
