SELECT e.entry_id, e.corrects_entry_id, t.entry_id IS NOT NULL AS target_found,
       t.amount_text AS old_amount_text, e.amount_text AS new_amount_text,
       CASE WHEN target_found THEN t.amount_text IS DISTINCT FROM e.amount_text END
           AS amount_differs,
       count(*) OVER (PARTITION BY e.corrects_entry_id) - 1 AS rivals
FROM manual_entries e LEFT JOIN manual_entries t ON t.entry_id = e.corrects_entry_id
WHERE e.corrects_entry_id IS NOT NULL
