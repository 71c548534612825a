SELECT d.company_id, date, period_year, period_month,
       (date - date_of_publish)::INTEGER AS report_age_days, ${five_multiples}
FROM price d LEFT JOIN financial f ON f.company_id = d.company_id AND date_of_publish <= date
QUALIFY row_number() OVER (
    PARTITION BY price_id ORDER BY date_of_publish DESC, period_year DESC, period_month DESC
) = 1
