WITH lots AS (
    SELECT company_id, year(date_purchased)::INTEGER AS purchase_year,
           month(date_purchased) AS month, sum(shares)::BIGINT AS shares
    FROM portfolio GROUP BY ALL
), traded AS (
    SELECT company_id, year(date) AS purchase_year, month(date) AS month,
           (sum(volume) // 100)::BIGINT AS most
    FROM price GROUP BY ALL
), months AS (
    SELECT company_id, purchase_year, month, coalesce(shares, 0) AS wanted, most
    FROM (SELECT DISTINCT company_id, purchase_year, unnest(range(1, 13)) AS month FROM lots)
    LEFT JOIN lots USING (company_id, purchase_year, month)
    LEFT JOIN traded USING (company_id, purchase_year, month)
)
SELECT company_id, purchase_year, list(wanted ORDER BY month) AS bought,
       list(most ORDER BY month) AS capacity, list(wanted % 100 ORDER BY month) AS odd_shares,
       list(if(most IS NULL, NULL, least(wanted, most)) ORDER BY month) AS fillable,
       list(wanted > most ORDER BY month) AS over_capacity
FROM months GROUP BY ALL
