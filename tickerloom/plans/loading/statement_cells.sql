-- Every numeric cell on a named statement line of a registered company.
WITH cells AS (
    UNPIVOT statement_feed ON COLUMNS('^p\d{4}_\d+$') INTO NAME period VALUE cell
)
SELECT company_id, period[2:5]::INTEGER AS period_year, period[7:]::INTEGER AS period_month,
       item, TRY_CAST(cell AS DOUBLE) AS value
FROM cells
JOIN company ON ticker = symbol || '.IS'
LEFT JOIN statement_labels ON label = lower(replace(financial_item_name_en, chr(160), ' '))
WHERE financial_item_name_en IS NOT NULL
  AND regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
  AND isfinite(TRY_CAST(cell AS DOUBLE))
