WITH days AS (
    SELECT company_id, date FROM price
    UNION SELECT company_id, date FROM (${prices_from_feeds})
), periods AS (
    SELECT company_id, period_year, period_month FROM financial
    UNION SELECT company_id, period_year, period_month FROM (${statement_cells})
), day_counts AS (
    SELECT d.company_id, count(*) AS days, count(f.period_year) AS matched, max(date) AS last_date
    FROM days d LEFT JOIN periods f ON ${is_lagged_report}
    GROUP BY ALL
), period_counts AS (
    SELECT company_id, count(*) AS reports FROM periods GROUP BY ALL
)
SELECT company_id, coalesce(days, 0) AS price_rows, coalesce(reports, 0) AS financial_rows,
       coalesce(reports, 0) AS ratio_rows, coalesce(days, 0) AS multiple_rows,
       coalesce(matched, 0) AS matched_rows, last_date
FROM day_counts FULL JOIN period_counts USING (company_id)
