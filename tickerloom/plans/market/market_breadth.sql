SELECT date, count(*) FILTER (close > open) AS risers, count(*) FILTER (close < open) AS fallers,
       count(*) FILTER (close = open) AS flat,
       risers / nullif(risers + fallers + flat, 0) AS rise_rate,
       avg(volume) FILTER (close > open) AS riser_volume,
       avg(volume) FILTER (close < open) AS faller_volume
FROM price GROUP BY date
