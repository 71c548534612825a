WITH reports AS (
    SELECT *, net_income_ttm / nullif(lag(net_income_ttm, 4) OVER w, 0) - 1 AS growth
    FROM financial
    WINDOW w AS (PARTITION BY company_id ORDER BY period_year, period_month)
)
SELECT d.company_id, date AS date_of_price, period_year, period_month, ${five_multiples},
       pe / nullif(growth, 0) / 100 AS peg
FROM price d LEFT JOIN reports f ON ${is_lagged_report}
