SELECT count(*) AS price_rows, count(DISTINCT company_id) AS companies,
       count(DISTINCT date) AS trading_days, min(date) AS first_date, max(date) AS last_date,
       sum(volume)::BIGINT AS total_volume,
       min(close) AS min_close, max(close) AS max_close, avg(close) AS mean_close
FROM price
