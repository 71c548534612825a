SELECT company_id, max(close) + min(close) AS max_plus_min,
       sum(close * volume) / nullif(sum(volume) FILTER (close IS NOT NULL), 0) AS weighted_close
FROM price GROUP BY ALL
