WITH returns AS (
    SELECT company_id, date,
           close / lag(close) OVER (PARTITION BY company_id ORDER BY date) - 1 AS own
    FROM price WHERE close > 0
    QUALIFY own IS NOT NULL
)
SELECT company_id, count(*) AS n,
       CASE WHEN n < 3 OR min(market) = max(market) THEN NULL WHEN min(own) = max(own) THEN 0
            ELSE regr_slope(own, market) END AS beta,
       CASE WHEN beta IS NOT NULL AND min(own) < max(own) THEN corr(own, market) END AS r
FROM (SELECT *, avg(own) OVER (PARTITION BY date) AS market FROM returns)
GROUP BY company_id
