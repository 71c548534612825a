SELECT sector, period_year, period_month, count(*) AS companies,
       list(company_id ORDER BY revenue_ttm DESC, company_id)[1] AS leader_id,
       max(revenue_ttm) AS leader_revenue,
       list(company_id ORDER BY revenue_ttm DESC, company_id)[3] AS third_id,
       list(revenue_ttm ORDER BY revenue_ttm DESC)[3] AS third_revenue
FROM financial JOIN company USING (company_id)
WHERE revenue_ttm IS NOT NULL
GROUP BY ALL
