SELECT log_id, year(ts)::INTEGER AS ts_year, month(ts)::INTEGER AS ts_month,
       day(ts)::INTEGER AS ts_day, hour(ts)::INTEGER AS ts_hour,
       minute(ts)::INTEGER AS ts_minute, second(ts)::INTEGER AS ts_second,
       isodow(ts)::INTEGER - 1 AS weekday_no, isodow(ts)::INTEGER AS iso_weekday,
       floor(epoch(ts))::BIGINT AS epoch_seconds,
       (DATE '2025-09-03' - ts::DATE)::INTEGER AS age_days,
       ts + INTERVAL '12 days 3 hours' AS follow_up, ts::DATE + 7 AS week_later,
       (ts + INTERVAL 1 MONTH)::DATE AS month_later, last_day(ts::DATE + 1) AS next_month_end
FROM app_logs
