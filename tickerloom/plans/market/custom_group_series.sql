SELECT company_id, date, avg(close) OVER (PARTITION BY company_id) AS mean_close,
       list_reduce(list(close) OVER (PARTITION BY company_id ORDER BY date),
                   lambda smoothed, latest: 0.1 * latest + 0.9 * smoothed) AS smoothed_close
FROM price WHERE close IS NOT NULL
