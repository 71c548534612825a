-- Every calendar day from each company's first price to its last.
SELECT company_id, min(date) AS first_date,
       unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
FROM price GROUP BY company_id
