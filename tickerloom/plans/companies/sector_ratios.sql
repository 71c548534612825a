SELECT sector, period_year, period_month, ratio_name,
       count(value) AS n, avg(value) AS mean, median(value) AS median
FROM (
    SELECT sector, period_year, period_month,
           unnest(['current_ratio', 'debt_to_equity', 'net_income_margin_ttm', 'roe_ttm',
                   'asset_turnover']) AS ratio_name,
           unnest([current_ratio, debt_to_equity, net_income_margin_ttm, roe_ttm, asset_turnover])
               AS value
    FROM (${calc_ratios}) JOIN company USING (company_id)
)
GROUP BY ALL
