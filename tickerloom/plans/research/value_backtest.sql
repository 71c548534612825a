WITH quotes AS (
    SELECT *, date_trunc('month', date)::DATE AS month_start
    FROM price WHERE close > 0 AND market_cap > 0
    QUALIFY date = max(date) OVER (PARTITION BY company_id, month_start)
), ranked AS (
    SELECT d.month_start, n.close / d.close - 1 AS by_close,
           n.market_cap / d.market_cap - 1 AS by_cap,
           coalesce(if(abs(by_cap) < abs(by_close), by_cap, by_close), 0) AS gain,
           (5 * (row_number() OVER (
               PARTITION BY d.month_start ORDER BY net_income_ttm / d.market_cap DESC, d.company_id
           ) - 1) // count(*) OVER (PARTITION BY d.month_start) + 1)::INTEGER AS quintile
    FROM quotes d
    JOIN financial f ON ${is_lagged_report}
    LEFT JOIN quotes n
        ON n.company_id = d.company_id AND n.month_start = d.month_start + INTERVAL 1 MONTH
    WHERE net_income_ttm IS NOT NULL AND (d.date < date_of_publish) IS NOT TRUE
      AND d.month_start < (SELECT date_trunc('month', max(date)) FROM price)
)
SELECT month_start, quintile, count(*) AS companies, avg(gain) AS mean_return,
       sum(sum(gain)) OVER whole / sum(count(*)) OVER whole AS market_return,
       product(1 + avg(gain)) OVER (PARTITION BY quintile ORDER BY month_start) AS growth
FROM ranked GROUP BY month_start, quintile
WINDOW whole AS (PARTITION BY month_start)
