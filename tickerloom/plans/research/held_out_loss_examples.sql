-- The reports that next_quarter_loss_model scores, and the simple predictor that it has to beat.
SELECT f.company_id, f.period_year, f.period_month, f.net_income_q < 0 AS is_loss,
       p.net_income_q / p.revenue_q AS last_margin
FROM financial f JOIN financial p USING (company_id)
WHERE p.period_year * 12 + p.period_month + 3 = f.period_year * 12 + f.period_month
  AND f.net_income_q IS NOT NULL AND p.net_income_q IS NOT NULL AND p.revenue_q > 0
  AND f.period_year = (SELECT max(period_year) FROM financial)
