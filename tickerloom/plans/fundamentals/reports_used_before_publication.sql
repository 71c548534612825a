SELECT f.company_id, period_year, period_month, date_of_publish,
       count(*) AS early_days, min(date) AS first_date, max(date) AS last_date
FROM price d JOIN financial f ON ${is_lagged_report}
WHERE date < date_of_publish
GROUP BY ALL
