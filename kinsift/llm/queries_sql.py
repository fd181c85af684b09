"""Reference implementations of the exact corpus queries in DuckDB SQL."""

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, translate(text, '{_ASCII_UPPER}', '{_ASCII_UPPER.lower()}') AS lowered,
           regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda first: array_to_string(words[first:first + 4], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id, count(*) AS group_size
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""

EMBEDDING_NEIGHBORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vec FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT query.vec_id AS query_id,
       (row_number() OVER (
           PARTITION BY query.vec_id ORDER BY list_dot_product(query.vec, base.vec) DESC, base.vec_id
       ))::INT AS rank,
       base.vec_id, list_dot_product(query.vec, base.vec)::BIGINT AS score
FROM vectors query JOIN vectors base ON query.vec_id != base.vec_id
WHERE query.vec_id % 50 = 0 QUALIFY rank <= 5
"""
