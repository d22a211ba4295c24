"""DuckDB reference queries for four of the corpus jobs, computed on the raw text without hashes, pivots or shifts.

The queries assume that ids are unique and non-null.
"""

from string import ascii_lowercase, ascii_uppercase

_BETWEEN_SPACES = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _word_ngrams_sql(table: str, key: str, word_pattern: str, size: int) -> str:
    """Build SQL for each word's position (``place``) and the n-gram of up to ``size`` words starting there (``run``).

    ``is_whole`` flags complete n-grams. A text with fewer than ``size`` words counts as one complete n-gram.
    """
    return f"""
        SELECT *, len(run) = {size} OR place = 1 AS is_whole
        FROM (
            SELECT {key}, place, list(word) OVER ahead AS run
            FROM (
                SELECT {key}, generate_subscripts(words, 1) AS place, unnest(words) AS word
                FROM (
                    SELECT {key}, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS folded,
                        regexp_extract_all(folded, '{word_pattern}') AS words
                    FROM {table}))
            WINDOW ahead AS (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING))"""


ARCHIVE_PAGES = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    stored AS (
        SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS response_id
        FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(response_id = page_id, 'response', 'revisit') AS record_type, nullif(response_id, page_id) AS refers_to
    FROM stored"""

DROP_REPEATED_LINES = """
    WITH split AS (SELECT doc_id, text, if(text <> '', string_split(text, chr(10)), []) AS parts FROM documents),
    lines AS (SELECT doc_id, generate_subscripts(parts, 1) AS number, unnest(parts) AS line FROM split),
    filled AS (SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines WHERE content <> ''),
    windows AS (
        SELECT doc_id, number AS opening, max(number) OVER ahead AS closing, list(content) OVER ahead AS contents
        FROM filled
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
    later AS (
        SELECT * FROM windows WHERE len(contents) = 3
        QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, opening) > 1),
    cut AS (SELECT doc_id, unnest(generate_series(opening, closing)) AS number FROM later),
    kept AS (
        SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest, count(*) AS n_kept
        FROM lines ANTI JOIN cut USING (doc_id, number)
        GROUP BY doc_id)
    SELECT doc_id, if(split.text IS NULL, NULL, coalesce(rest, '')) AS text, len(parts) AS n_lines,
        len(parts) - coalesce(n_kept, 0) AS n_removed
    FROM split LEFT JOIN kept USING (doc_id)"""

GROUP_NEAR_DUPLICATES = f"""
    WITH RECURSIVE shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
        FROM ({_word_ngrams_sql("documents", "doc_id", _BETWEEN_SPACES, 5)})
        WHERE is_whole),
    sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT one.doc_id, other.doc_id AS other_id
        FROM sized AS one JOIN sized AS other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM documents
        UNION
        SELECT other_id, origin FROM reached JOIN links USING (doc_id) WHERE origin < other_id)
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
    GROUP BY doc_id, size"""

FLAG_BENCHMARK_OVERLAP = f"""
    WITH places AS MATERIALIZED ({_word_ngrams_sql("documents", "doc_id", _ALPHANUMERIC, 13)}),
    patterns AS (SELECT item_id, run FROM ({_word_ngrams_sql("benchmark", "item_id", _ALPHANUMERIC, 13)}) WHERE is_whole),
    tried AS (
        SELECT doc_id, place, run[:size] AS run FROM places, (SELECT DISTINCT len(run) AS size FROM patterns)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(run))) AS hit
        FROM tried JOIN patterns USING (run)),
    found AS (
        SELECT doc_id, count(DISTINCT hit) AS words_hit, list_sort(list(DISTINCT item)) AS items
        FROM hits
        GROUP BY doc_id),
    lengths AS (SELECT doc_id, count(*) AS words FROM places GROUP BY doc_id)
    SELECT doc_id, coalesce(words, 0) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
        sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM documents LEFT JOIN lengths USING (doc_id) LEFT JOIN found USING (doc_id)"""
