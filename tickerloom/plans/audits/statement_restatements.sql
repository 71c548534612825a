WITH figures AS (
    SELECT company_id, period_year, period_month, item,
           CASE item WHEN 'revenue' THEN revenue_c WHEN 'net_income' THEN net_income_c
                     ELSE equity END AS stored_value,
           avg(value) AS feed_value
    FROM (${statement_cells}) JOIN financial USING (company_id, period_year, period_month)
    WHERE item IN ('revenue', 'net_income', 'equity')
    GROUP BY ALL
)
SELECT *, (feed_value - stored_value) / nullif(abs(stored_value), 0) AS deviation,
       coalesce(abs(feed_value - stored_value) > 0.5, true) AS restated
FROM figures
