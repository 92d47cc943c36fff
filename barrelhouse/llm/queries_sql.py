"""DuckDB SQL equivalents of some of ``queries``, using brute force over all windows and pairs."""


def _build_window_ctes(text_expr: str, width: int) -> str:
    """Build CTEs that tokenize documents (``split``) and list sliding windows (``windows``)."""
    return rf"""
        split AS (
            SELECT doc_id, regexp_extract_all(coalesce({text_expr}, ''), '[^ \t-\r]+') AS words
            FROM documents
        ), words AS (
            SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
        ), windows AS (
            SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS width
            FROM words WINDOW ahead AS (
                PARTITION BY doc_id ORDER BY place
                ROWS BETWEEN 0 PRECEDING AND {width - 1} FOLLOWING
            )
        )
    """


_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

JACCARD_COMPONENTS = f"""
WITH RECURSIVE {_build_window_ctes(_ASCII_LOWER, 5)},
sets AS (SELECT DISTINCT doc_id, phrase FROM windows WHERE width = 5 OR place = 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (phrase)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, (SELECT count(*) FROM sets WHERE doc_id = reach.doc_id) AS n_shingles,
       min(reached) AS component_id
FROM reach GROUP BY doc_id
"""

SUBSTRING_DEDUP = f"""
WITH {_build_window_ctes("text", 35)},
counted AS (
    SELECT *, width = 35 AND count(*) OVER (PARTITION BY phrase) > 1 AS repeats FROM windows
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scored QUALIFY rank <= 20
"""
