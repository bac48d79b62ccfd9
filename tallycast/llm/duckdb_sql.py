"""Brute-force DuckDB reference SQL for testing the corpus queries that have exact definitions."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, count(*) OVER (PARTITION BY text) AS n_copies, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS members
    FROM texts WHERE len(words) > 0
),
shingles AS (SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM shingles one JOIN shingles other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS member FROM texts
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = member
)
SELECT doc_id, (SELECT min(member) FROM reached WHERE reached.doc_id = texts.doc_id) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc_id = texts.doc_id) AS n_links,
       if(len(words) > 0, n_copies, 1) AS n_copies
FROM texts
"""

REPEATED_BYTES = """
WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes FROM documents
),
places AS (SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM texts),
strings AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS string
    FROM places
),
repeats AS (
    SELECT *, len(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeats
    FROM strings
),
covered AS (
    SELECT doc_id, place, byte, bool_or(repeats) OVER (in_order ROWS 49 PRECEDING) AS gone,
           bool_or(repeats) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS after_gone
    FROM repeats WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (gone AND after_gone IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
passages AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
repeats AS (
    SELECT *, size = 50 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM passages
),
covered AS (
    SELECT doc_id, place, word,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM repeats
)
SELECT doc_id, count(place) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_OVERLAP = r"""
WITH split AS (
    SELECT doc_id, item_id::VARCHAR AS item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
),
texts AS (SELECT doc_id, words FROM split WHERE doc_id IS NOT NULL),
quotes AS (
    SELECT item, unnest([words[i : i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS quote
    FROM split WHERE doc_id IS NULL AND len(words) > 0
),
stretches AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
           unnest([words[i + 1 : i + size] FOR i IN range(len(words))]) AS quote
    FROM texts, (SELECT DISTINCT len(quote) AS size FROM quotes)
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(quote))) AS place
    FROM stretches JOIN quotes USING (quote)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY 1, 2
"""
