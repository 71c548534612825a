SELECT * EXCLUDE (outcome) FROM (${load_prices})
