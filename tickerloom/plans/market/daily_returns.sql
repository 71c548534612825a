SELECT company_id, date, lag(close) OVER w AS previous_close,
       close - previous_close AS close_change,
       close / nullif(previous_close, 0) - 1 AS daily_return,
       CASE WHEN count(volume) OVER (w ROWS 19 PRECEDING) = 20
            THEN sum(volume) OVER (w ROWS 19 PRECEDING) END::BIGINT AS volume_20,
       CASE WHEN volume IS NOT NULL THEN sum(volume) OVER w END::BIGINT AS running_volume
FROM price
WINDOW w AS (PARTITION BY company_id ORDER BY date)
