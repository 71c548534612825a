WITH days AS (SELECT * FROM (${latest_market_caps}) JOIN company USING (ticker))
SELECT d.company_id, date, period_year, period_month, market_cap, ${five_multiples}
FROM days d LEFT JOIN financial f ON ${is_lagged_report}
