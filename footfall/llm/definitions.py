"""Brute-force reference implementations of selected queries in DuckDB SQL, over views named after the tables.

The statements assume that IDs are unique and non-null.
"""

EMBEDDING_CLASSES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v) AND a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), runs AS (
    SELECT is_item, id, size,
           unnest([{'start': i, 'run': array_to_string(words[i:i + size - 1], ' ')}
                   FOR i IN range(1, len(words) - size + 2)], recursive := true)
    FROM worded, (SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0)
    WHERE NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.size)) AS word
    FROM runs doc JOIN runs item USING (run)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
"""

LINE_RUN_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')
), ahead AS (
    SELECT doc_id, number, list(number) OVER below AS numbers, list(content) OVER below AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines)
    WHERE content != ''
    WINDOW below AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, number, numbers[size] AS last, contents[1:size] AS run
    FROM ahead, range(1, 4) sizes(size)
    WHERE size = 3 OR len(regexp_extract_all(array_to_string(contents[1:size], ' '), '[^ \t\r]+')) >= 50
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(number, last + 1)) AS number, true AS gone
    FROM (FROM runs WHERE last NOTNULL QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1)
), marked AS (
    SELECT *, gone AND lag(gone) OVER (PARTITION BY doc_id ORDER BY number) ISNULL AS opens
    FROM lines LEFT JOIN removed USING (doc_id, number)
)
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_removed, count(*) FILTER (opens) AS n_runs,
       if(n_lines = 0, any_value(text), coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone ISNULL), ''))
           AS text
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
