WITH slots AS (
    SELECT DISTINCT company_id, period_year, unnest([3, 6, 9, 12]) AS period_month FROM financial
)
SELECT company_id, period_year,
       list(revenue_q ORDER BY period_month) AS revenue,
       list(net_income_q / nullif(revenue_q, 0) ORDER BY period_month) AS margins,
       list(revenue_q ORDER BY period_month) FILTER (period_month > 6) AS second_half,
       coalesce(list(revenue_q ORDER BY period_month)
           FILTER (net_income_q > 0 AND revenue_q IS NOT NULL), []) AS profitable_revenue,
       min(revenue_q) AS revenue_min, max(revenue_q) AS revenue_max,
       sum(revenue_q) AS revenue_sum, avg(revenue_q) AS revenue_mean,
       sum(revenue_q * net_income_q) AS dot_product
FROM slots LEFT JOIN financial USING (company_id, period_year, period_month)
GROUP BY ALL
