WITH RECURSIVE descent AS (
    SELECT e.entry_id, e.entry_id AS root_entry_id, 0 AS depth
    FROM manual_entries e ANTI JOIN manual_entries t ON t.entry_id = e.corrects_entry_id
    UNION ALL
    SELECT e.entry_id, d.root_entry_id, d.depth + 1
    FROM descent d JOIN manual_entries e ON e.corrects_entry_id = d.entry_id
)
SELECT entry_id, root_entry_id, depth,
       nullif(count(root_entry_id) OVER (PARTITION BY root_entry_id), 0) AS family_size
FROM manual_entries LEFT JOIN descent USING (entry_id)
