"""Brute-force DuckDB reference queries that define the expected results of some reports."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

LICENSE_PHRASES = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
places AS (
    SELECT doc_id, len(words) AS n_words, list_filter(
        list_transform(range(len(words)), lambda i: {{'word': i, 'label': CASE
            WHEN words[i + 1 : i + 2] = ['mit', 'license'] THEN 'mit'
            WHEN words[i + 1 : i + 2] = ['apache', 'license'] THEN 'apache'
            WHEN words[i + 1 : i + 3] = ['general', 'public', 'license'] THEN 'gpl' END}}),
        lambda place: place.label IS NOT NULL) AS found
    FROM texts
)
SELECT doc_id, n_words, len(found) AS n_base,
    found[1].word AS first_word, found[-1].word AS last_word,
    coalesce(array_to_string(list_sort(list_distinct([x.label FOR x IN found])), ','), '')
        AS base_labels
FROM places
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size,
        unnest([array_to_string(words[i + 1 : i + size], ' ')
            FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM items WHERE size > 0
), runs AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + size], ' ')
            FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
    FROM runs JOIN windows USING (phrase)
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i + 1 : i + 5], ' ')
        FOR i IN range(least(len(words), greatest(len(words) - 4, 1)))]) AS shingles
    FROM texts
), members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION SELECT other, origin FROM reached JOIN links ON doc_id = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id)
    USING (doc_id)
"""
