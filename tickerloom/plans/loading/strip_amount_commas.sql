SELECT * REPLACE (replace(amount_text, ',', '') AS amount_text),
       coalesce(e.amount_text LIKE '%,%', false) AS was_changed
FROM manual_entries e
