WITH entries AS (
    SELECT entry_id, item, upper(trim(symbol, ' ')) || '.IS' AS ticker,
           TRY_CAST(period_text[:4] AS INTEGER) AS period_year,
           TRY_CAST(period_text[6:] AS INTEGER) AS period_month,
           TRY_CAST(regexp_extract(replace(amount_text, ',', ''), '-?\d+(\.\d+)?') AS DOUBLE)
               AS filed
    FROM manual_entries e
    WHERE item IN ('revenue', 'net_income', 'equity')
      AND regexp_full_match(period_text, '\d{4}/\d\d?')
      AND NOT EXISTS (SELECT 1 FROM manual_entries WHERE corrects_entry_id = e.entry_id)
)
SELECT entry_id, company_id, period_year, period_month, item, filed,
       CASE item WHEN 'revenue' THEN revenue_c WHEN 'net_income' THEN net_income_c
                 ELSE equity END AS stored_value,
       abs(stored_value - filed) / nullif(abs(filed), 0) AS deviation
FROM entries
JOIN company USING (ticker)
JOIN financial USING (company_id, period_year, period_month)
WHERE filed IS NOT NULL
