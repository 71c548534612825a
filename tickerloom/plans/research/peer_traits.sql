-- The companies and traits that peer_clusters groups.
SELECT company_id, gross_profit_ttm / revenue_ttm AS gross_margin,
       net_income_ttm / revenue_ttm AS net_margin,
       gross_debt / (fixed_assets + current_assets) AS debt_to_assets,
       revenue_ttm / (fixed_assets + current_assets) AS asset_turnover
FROM financial
WHERE revenue_ttm > 0 AND fixed_assets + current_assets > 0
  AND gross_profit_ttm + net_income_ttm + gross_debt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY period_year DESC, period_month DESC) = 1
