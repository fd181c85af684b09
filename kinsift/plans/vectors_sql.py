"""DuckDB reference queries for valid vectors and their exact, brute-force nearest neighbours."""

_VALID_VECTOR_PREDICATE = (
    "len(vec) = 128 AND len(list_filter(vec, lambda value: isfinite(value))) = 128"
)

VALID_BASE_VECTORS = f"SELECT vec_id, vec::DOUBLE[] AS vec FROM base_vectors WHERE {_VALID_VECTOR_PREDICATE}"

VALID_QUERY_VECTORS = f"SELECT query_id, vec::DOUBLE[] AS vec FROM query_vectors WHERE {_VALID_VECTOR_PREDICATE}"

EXACT_NEIGHBORS = f"""
WITH queries AS MATERIALIZED ({VALID_QUERY_VECTORS}), base AS MATERIALIZED ({VALID_BASE_VECTORS})
SELECT query_id, vec_id, list_distance(queries.vec, base.vec) AS distance,
       (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INT AS rank
FROM queries, base QUALIFY rank <= 100
"""

POSITIVE_BAND_MATES = f"""
WITH pairs AS (
    SELECT query_id, vec_id,
           list_filter(range(128), lambda i: (queries.vec[i + 1] > 0) <> (base.vec[i + 1] > 0)) AS differing
    FROM ({VALID_QUERY_VECTORS}) queries, ({VALID_BASE_VECTORS}) base
)
SELECT query_id, vec_id, len(differing)::DOUBLE AS distance,
       row_number() OVER (PARTITION BY query_id ORDER BY len(differing), vec_id) AS rank
FROM pairs WHERE len(list_distinct(list_transform(differing, lambda i: i // 16))) < 8
"""
