WITH cumulative AS (
    SELECT company_id, item, period_year, period_month, period_year * 12 + period_month AS months,
           avg(value) AS value_c
    FROM (${statement_cells})
    WHERE item IN ('revenue', 'gross_profit', 'operating_profit', 'net_income')
    GROUP BY ALL
), quarterly AS (
    SELECT a.*, if(a.period_month = 3, a.value_c, a.value_c - b.value_c) AS value_q
    FROM cumulative a LEFT JOIN cumulative b
      ON a.company_id = b.company_id AND a.item = b.item AND b.months = a.months - 3
)
SELECT a.company_id, a.period_year, a.period_month, a.item, a.value_c, a.value_q,
       CASE WHEN count(b.value_q) FILTER (a.months - b.months IN (0, 3, 6, 9)) = 4
            THEN sum(b.value_q) FILTER (a.months - b.months IN (0, 3, 6, 9)) END AS value_ttm,
       max(a.value_q / nullif(b.value_q, 0) - 1) FILTER (a.months - b.months = 3) AS growth_qoq,
       max(a.value_q / nullif(b.value_q, 0) - 1) FILTER (a.months - b.months = 12) AS growth_yoy
FROM quarterly a JOIN quarterly b USING (company_id, item)
GROUP BY ALL
