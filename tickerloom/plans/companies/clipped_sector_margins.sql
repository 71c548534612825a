WITH RECURSIVE passes AS (
    SELECT sector, count(*) AS total, 0 AS pass, list(net_income_q / revenue_q) AS margins
    FROM financial JOIN company USING (company_id)
    WHERE net_income_q IS NOT NULL AND revenue_q > 0
    GROUP BY sector
    UNION ALL
    SELECT sector, total, pass + 1,
           list_filter(margins, lambda margin: abs(margin - mean) <= 3 * std) AS remaining
    FROM (SELECT *, list_avg(margins) AS mean, list_stddev_pop(margins) AS std FROM passes)
    WHERE list_min(margins) < list_max(margins) AND len(remaining) < len(margins)
)
SELECT sector, len(margins) AS kept, total - len(margins) AS removed, pass AS rounds,
       list_avg(margins) AS mean_margin, list_stddev_pop(margins) AS std_margin
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY sector)
