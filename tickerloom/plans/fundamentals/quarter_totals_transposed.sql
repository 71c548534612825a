SELECT period_year, measure,
       sum(value) FILTER (period_month = 3) AS month_3,
       sum(value) FILTER (period_month = 6) AS month_6,
       sum(value) FILTER (period_month = 9) AS month_9,
       sum(value) FILTER (period_month = 12) AS month_12
FROM financial UNPIVOT INCLUDE NULLS (
    value FOR measure IN (revenue_q, gross_profit_q, operating_profit_q, ebitda_q, net_income_q)
)
GROUP BY ALL
