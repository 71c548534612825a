SELECT * FROM price QUALIFY date = max(date) OVER (PARTITION BY company_id)
