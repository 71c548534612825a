WITH spans AS (
    SELECT company_id, min((period_year, period_month)) AS earliest,
           max((period_year, period_month)) AS latest
    FROM financial GROUP BY ALL
), expected AS (
    SELECT company_id, ticker,
           unnest((SELECT list(DISTINCT {period_year: period_year, period_month: period_month})
                   FROM financial), recursive := true)
    FROM company
)
SELECT company_id, period_year, period_month, ticker,
       CASE WHEN earliest IS NULL THEN 'no_reports'
            WHEN (period_year, period_month) < earliest THEN 'before_first'
            WHEN (period_year, period_month) > latest THEN 'after_last'
            ELSE 'gap' END AS reason
FROM expected
LEFT JOIN spans USING (company_id)
ANTI JOIN financial USING (company_id, period_year, period_month)
