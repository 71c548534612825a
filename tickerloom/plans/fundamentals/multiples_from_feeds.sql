WITH cumulative AS (
    SELECT company_id, period_year, period_month, item, x[item] AS c
    FROM (${statement_items}), unnest(['net_income', 'revenue', 'equity']) AS wanted(item)
    WHERE x IS NOT NULL
), days AS (
    SELECT * FROM (${latest_market_caps}) JOIN company USING (ticker)
)
SELECT d.company_id, date, market_cap,
       market_cap / nullif(ttm['net_income'], 0) AS pe,
       market_cap / nullif(c['equity'], 0) AS pb,
       market_cap / nullif(ttm['revenue'], 0) AS ps
FROM days d LEFT JOIN (${quarterly_and_trailing}) f ON ${is_lagged_report}
