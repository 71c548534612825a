WITH cumulative AS (
    SELECT company_id, period_year, period_month,
           unnest(['revenue', 'gross_profit', 'operating_profit', 'ebitda', 'net_income']) AS item,
           unnest([revenue_c, gross_profit_c, operating_profit_c, ebitda_c, net_income_c]) AS c
    FROM financial
), stored AS (
    SELECT company_id, period_year, period_month, measure, stored_value
    FROM financial UNPIVOT INCLUDE NULLS (
        stored_value FOR measure IN (
            revenue_q, gross_profit_q, operating_profit_q, ebitda_q, net_income_q,
            revenue_ttm, gross_profit_ttm, operating_profit_ttm, ebitda_ttm, net_income_ttm
        )
    )
)
SELECT company_id, period_year, period_month, measure, stored_value,
       if(ends_with(measure, '_q'), q[measure[:-3]], ttm[measure[:-5]]) AS rebuilt_value
FROM stored JOIN (${quarterly_and_trailing}) USING (company_id, period_year, period_month)
WHERE rebuilt_value IS NOT NULL AND coalesce(abs(rebuilt_value - stored_value) > 0.5, true)
