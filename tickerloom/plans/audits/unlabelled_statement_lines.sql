SELECT label, count(*) AS lines, count(DISTINCT symbol) AS symbols
FROM (
    SELECT symbol, lower(replace(financial_item_name_en, chr(160), ' ')) AS label
    FROM statement_feed WHERE financial_item_name_en IS NOT NULL
)
WHERE label NOT IN (SELECT label FROM statement_labels)
GROUP BY ALL
