-- All the values whose quantiles approx_pe_quantiles estimates.
SELECT sector, date_trunc('month', date)::DATE AS month_start,
       list(market_cap / net_income_ttm) AS pes
FROM price d
JOIN financial f ON ${is_lagged_report}
JOIN company c ON c.company_id = d.company_id
WHERE market_cap > 0 AND net_income_ttm > 0
GROUP BY ALL
