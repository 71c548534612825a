SELECT * FROM financial
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY period_year DESC, period_month DESC) = 1
