SELECT company_id, period_year, period_month, sector, net_income_ttm / equity AS roe,
       avg(roe) OVER peers AS peer_mean, median(roe) OVER peers AS peer_median,
       abs(roe - peer_mean) AS distance, (roe >= peer_median)::INTEGER AS high_flag
FROM financial JOIN company USING (company_id)
WHERE net_income_ttm IS NOT NULL AND equity > 0
WINDOW peers AS (PARTITION BY sector, period_year, period_month)
QUALIFY peer_mean > 0
