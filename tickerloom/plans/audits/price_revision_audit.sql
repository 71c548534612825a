WITH downloads AS (
    SELECT company_id, date, field, fetch_id, avg(value) AS value,
           CASE field WHEN 'Open' THEN open WHEN 'High' THEN high WHEN 'Low' THEN low
                      WHEN 'Close' THEN close ELSE volume END AS stored_value
    FROM price_feed JOIN company USING (ticker) JOIN price USING (company_id, date)
    WHERE isfinite(value) AND field IN ('Open', 'High', 'Low', 'Close', 'Volume')
    GROUP BY ALL
)
SELECT company_id, date, field, count(*) AS downloads, stored_value,
       arg_max(value, fetch_id) AS feed_value, min(value) AS lowest, max(value) AS highest,
       stored_value IS DISTINCT FROM feed_value AS revised
FROM downloads
GROUP BY company_id, date, field, stored_value
