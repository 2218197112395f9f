"""Reference DuckDB SQL for the corpus reports, run against a `documents` view with unique ids.

These queries compare text directly, whereas the operators compare hashes, and are intended for small tables.
The quality and perplexity queries return only the columns that do not depend on a fitted model.
"""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXTS_CTE = "texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)"


def _words(text_expr: str = "text") -> str:
    """Build the CTEs `texts`, `lists` (a word array per text) and `words` (a row per word, with 1-based `place`)."""
    return f"""{_TEXTS_CTE},
    lists AS (SELECT doc_id, regexp_extract_all({text_expr}, {_WORD_PATTERN}) AS words FROM texts),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM lists)"""


def _build_windows_cte(window_size: int) -> str:
    """Build the `windows` CTE, whose `content` is the `window_size` words starting at each position."""
    return f"""windows AS (
        SELECT doc_id, place, array_to_string(list(word) OVER run, ' ') AS content FROM words
        WINDOW run AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING)
        QUALIFY count(*) OVER run = {window_size}
    )"""


def _build_coverage_cte(table: str, window_size: int) -> str:
    """Build the `marked` CTE, which flags rows of `table` as `covered` if they fall in a window from `starts`."""
    return f"""marked AS (
        SELECT {table}.*,
            count(starts.place) OVER (PARTITION BY doc_id ORDER BY place ROWS {window_size - 1} PRECEDING) > 0 AS covered
        FROM {table} LEFT JOIN starts USING (doc_id, place)
    )"""


_DUPLICATE_STARTS_CTE = "starts AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content))"

DOCUMENT_STATISTICS = f"""
WITH {_words()}, {_build_windows_cte(3)},
    starts AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
    {_build_coverage_cte("words", 3)},
    by_word AS (
        SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
            count(*) FILTER (covered) AS n_repeat_words
        FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
    ),
    by_line AS (
        SELECT doc_id, len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
            list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
        FROM texts
    )
SELECT doc_id, n_words, word_chars, n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM by_word JOIN by_line USING (doc_id)
"""

# Also requires a `training` view with the doc_id of each training document. A space is the end-of-document token.
UNIGRAM_SCORES = f"""
WITH {_words(_LOWERCASE_TEXT)},
    tokens AS (SELECT doc_id, word FROM words UNION ALL SELECT doc_id, ' ' FROM texts),
    counts AS (SELECT word, count(*) AS uses FROM tokens JOIN training USING (doc_id) GROUP BY word),
    totals AS (SELECT coalesce(sum(uses), 0)::BIGINT AS tokens, count(*) AS different FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(uses) AS n_known, (SELECT tokens FROM totals) AS train_tokens,
    sum(log10((coalesce(uses, 0) + 0.5) / (SELECT tokens + 0.5 * (different + 1) FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (word) GROUP BY doc_id
"""

REPEATED_WORDS = f"""
WITH {_words()}, {_build_windows_cte(50)}, {_DUPLICATE_STARTS_CTE}, {_build_coverage_cte("words", 50)}
SELECT doc_id, count(word) AS n_words, count(*) FILTER (covered) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT covered), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

REPEATED_BYTES = f"""
WITH {_TEXTS_CTE},
    places AS NOT MATERIALIZED (
        SELECT doc_id, encode(text) AS data, unnest(range(1, strlen(text) + 1)) AS place FROM texts
    ),
    bytes AS (SELECT doc_id, place, hex(data[place:place]) AS digits FROM places),
    windows AS (SELECT doc_id, place, data[place:place + 49] AS content FROM places WHERE octet_length(content) = 50),
    {_DUPLICATE_STARTS_CTE}, {_build_coverage_cte("bytes", 50)},
    runs AS (SELECT *, lag(covered, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows_covered FROM marked)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (covered) AS n_removed,
    count(*) FILTER (covered AND NOT follows_covered) AS n_spans,
    sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT covered), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_words(_LOWERCASE_TEXT)}, {_build_windows_cte(2)},
    shingles AS (SELECT doc_id, content FROM windows UNION SELECT doc_id, words[1] FROM lists WHERE len(words) = 1),
    sizes AS (SELECT doc_id, count(content) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS MATERIALIZED (
        SELECT one.doc_id, other.doc_id AS neighbour FROM sized one JOIN sized other USING (content)
        GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
        HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
    ),
    reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM texts UNION SELECT neighbour, origin FROM reached JOIN links USING (doc_id)
    )
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
