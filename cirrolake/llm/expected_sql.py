"""DuckDB reference queries used by the tests, covering the parts of this package that SQL can express."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXTS_SQL = "(SELECT doc_id, coalesce(text, '') AS text FROM documents)"

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM {_TEXTS_SQL}),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 2], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 2, sign(len(words))))]) AS shingles
    FROM worded),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM held AS a JOIN held AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reached WHERE doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = sets.doc_id) AS n_links
FROM sets
"""

QUALITY_COUNTS_SQL = f"""
WITH parts AS (
    SELECT *, regexp_extract_all(text, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM {_TEXTS_SQL}),
windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 4)) AS first_word,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, len(words) - 4)]) AS five
    FROM parts),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT first_word + step) AS repeats FROM repeated, range(5) AS steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""

SHARD_PLACES_SQL = f"""
WITH sized AS (SELECT doc_id, strlen(text) + 1 AS size FROM {_TEXTS_SQL}),
placed AS (
    SELECT *, (2 * sum(size) OVER (ORDER BY doc_id) - size) * 8 // (2 * sum(size) OVER ()) AS shard
    FROM sized)
SELECT doc_id, size, 'bytes' AS law, shard::INTEGER AS shard, row_number() OVER so_far - 1 AS slot,
       NULL::INTEGER AS grown_shard, (sum(size) OVER so_far - size)::BIGINT AS byte_offset
FROM placed WINDOW so_far AS (PARTITION BY shard ORDER BY doc_id)
"""

_SECRET_ASSIGNMENT_PATTERN = """'(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)'"""

SECRET_COUNTS_SQL = f"""
SELECT doc_id,
       len([value FOR value IN regexp_extract_all(text, {_SECRET_ASSIGNMENT_PATTERN}, 2) IF length(value) >= 8]) AS n_assign,
       len([run FOR run IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF length(run) >= 16]) AS n_access,
       len([run FOR run IN regexp_extract_all(text, '[0-9a-f]+') IF length(run) >= 32]) AS n_hex
FROM {_TEXTS_SQL}
"""
