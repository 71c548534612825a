WITH entries AS (
    SELECT entry_id, item,
           translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               || '.IS' AS ticker,
           TRY_CAST(period_text[:4] AS INTEGER) AS period_year,
           TRY_CAST(period_text[6:] AS INTEGER) AS period_month,
           TRY_CAST(regexp_extract(replace(amount_text, ',', ''), '-?\d+(\.\d+)?') AS DOUBLE)
               AS amount
    FROM manual_entries e
    WHERE item IN ('revenue', 'net_income', 'equity')
      AND regexp_full_match(period_text, '\d{4}/(0?[369]|12)')
      AND NOT EXISTS (SELECT 1 FROM manual_entries WHERE corrects_entry_id = e.entry_id)
), typed AS (
    SELECT company_id, period_year, period_month, count(DISTINCT item)::INTEGER AS typed_items,
           arg_max(amount, entry_id) FILTER (item = 'revenue') AS typed_revenue,
           arg_max(amount, entry_id) FILTER (item = 'net_income') AS typed_income,
           arg_max(amount, entry_id) FILTER (item = 'equity') AS typed_equity
    FROM entries JOIN company USING (ticker) WHERE isfinite(amount) GROUP BY ALL
), history AS (
    SELECT * FROM financial FULL JOIN typed USING (company_id, period_year, period_month)
), cumulative AS (
    SELECT company_id, period_year, period_month, unnest(['revenue', 'net_income']) AS item,
           unnest([coalesce(typed_revenue, revenue_c), coalesce(typed_income, net_income_c)]) AS c
    FROM history SEMI JOIN typed USING (company_id)
)
SELECT company_id, period_year, period_month, coalesce(typed_items, 0) AS typed_items,
       c['revenue'] AS revenue_c, q['revenue'] AS revenue_q, ttm['revenue'] AS revenue_ttm,
       c['net_income'] AS net_income_c, q['net_income'] AS net_income_q,
       ttm['net_income'] AS net_income_ttm, coalesce(typed_equity, equity) AS equity
FROM history JOIN (${quarterly_and_trailing}) USING (company_id, period_year, period_month)
UNION ALL
SELECT company_id, period_year, period_month, 0, revenue_c, revenue_q, revenue_ttm,
       net_income_c, net_income_q, net_income_ttm, equity
FROM financial ANTI JOIN typed USING (company_id)
