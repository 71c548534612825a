WITH texts AS (
    SELECT entry_id, NULL AS company_id, company_text AS text FROM manual_entries
    UNION ALL SELECT NULL, company_id, company_name FROM company
), clean AS (
    SELECT *, trim(regexp_replace(
               replace(regexp_replace(text, '\([^)]*\)|\[[^\]]*\]', '', 'g'), '*', ''),
               '[\s\v\xA0]+', ' ', 'g'), ' ') AS cleaned
    FROM texts
), entries AS (
    SELECT entry_id, cleaned, string_split(nullif(cleaned, ''), ' ') AS words
    FROM clean WHERE entry_id IS NOT NULL
), short_names AS (
    SELECT company_id, regexp_replace(cleaned, ' A\.Ş\.$', '') AS name
    FROM clean WHERE company_id IS NOT NULL
), matches AS (
    SELECT entry_id, company_id, 'ticker' AS matched_by, 1 AS rule, word_no
    FROM (
        SELECT entry_id, unnest(words) AS ticker, generate_subscripts(words, 1) AS word_no
        FROM entries
    ) JOIN company USING (ticker)
    UNION ALL
    SELECT entry_id, company_id, 'two_words', 2, 1
    FROM entries JOIN short_names ON name = words[1] || ' ' || words[2]
    UNION ALL
    SELECT entry_id, company_id, 'one_word', 3, 1 FROM entries JOIN short_names ON name = words[1]
)
SELECT entry_id, cleaned, company_id, matched_by
FROM entries LEFT JOIN matches USING (entry_id)
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY rule, word_no, company_id) = 1
