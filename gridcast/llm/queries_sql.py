"""Brute-force DuckDB implementations of the corpus queries that can be fully expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_TEXT_SQL = "coalesce(text, '')"
_LOWERCASE_TEXT_SQL = f"translate({_TEXT_SQL}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

PASSAGES_REMOVED = f"""
WITH words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT doc_id, {_WORDS_SQL.format(_TEXT_SQL)} AS words FROM documents)
), windows AS (
    SELECT *, count(*) OVER ahead AS n, md5(string_agg(word, ' ') OVER ahead) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, n = 50 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_old FROM windows
), marked AS (
    SELECT *, bool_or(is_old) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        unnest([
            array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))
        ]) AS shingle
    FROM (SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)} AS words FROM documents) WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM (SELECT doc_id FROM documents) LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 90 * (a.n_shingles + b.n_shingles - n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""
