"""What some corpus queries return, in plain DuckDB SQL with no regard for scale. The tests compare the two."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS = f"""
WITH lowered AS (SELECT doc_id, {_LOWERCASE_TEXT} AS text FROM documents)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM lowered
WINDOW equal AS (PARTITION BY text)
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 2] FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM reach JOIN sizes USING (doc_id)
GROUP BY ALL
"""

BENCHMARK_CONTAMINATION = rf"""
WITH
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM items WHERE len(words) > 0),
item_windows AS (
    SELECT item_id, unnest(range(len(words) - width + 1)) AS item_start,
        unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS run
    FROM items JOIN widths ON width = least(len(words), 13)
),
doc_windows AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS run
    FROM worded JOIN widths ON width <= len(words)
),
hits AS MATERIALIZED (
    SELECT *, start - dense_rank() OVER (PARTITION BY doc_id, item_id, start - item_start ORDER BY start) AS island
    FROM doc_windows JOIN item_windows USING (run)
),
matches AS (
    SELECT doc_id, item_id::VARCHAR AS item, range(min(start), max(start + width)) AS positions
    FROM hits GROUP BY doc_id, item_id, start - item_start, island
)
SELECT doc_id, len(any_value(words)) AS n_words,
    len(list_distinct(flatten(list(positions)))) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
    coalesce(max(len(positions)), 0)::INTEGER AS longest_match
FROM worded LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PASSAGE_REMOVAL = r"""
WITH
worded AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 34)) AS start,
        unnest([array_to_string(words[i + 1:i + 35], ' ') FOR i IN range(len(words) - 34)]) AS run
    FROM worded
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY run) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS position FROM repeated),
placed AS (SELECT doc_id, unnest(range(len(words))) AS position, unnest(words) AS word FROM worded),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS text
    FROM placed ANTI JOIN removed USING (doc_id, position) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""
