WITH reports AS (
    SELECT *, last_day(make_date(period_year, period_month, 1)) AS period_end,
           period_end = max(period_end) OVER (PARTITION BY company_id) AS is_latest
    FROM financial WHERE period_month IN (3, 6, 9, 12)
)
SELECT company_id, date, period_year, period_month, period_end > date AS looks_ahead,
       ${five_multiples}
FROM price JOIN reports USING (company_id)
WHERE (is_latest AND date > period_end)
   OR date_trunc('quarter', date) = date_trunc('quarter', period_end)
