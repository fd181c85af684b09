"""Brute-force DuckDB reference queries for the exact post similarity jobs."""

from kinsift.plans.post_text_sql import ENCODED_POSTS, HOLDOUT_BAGS


def _scores(bags_sql: str, pair_condition: str) -> str:
    """Build SQL for all four similarity measures of post pairs (`a`, `b`) that overlap and satisfy `pair_condition`."""
    return f"""
    WITH bags AS MATERIALIZED ({bags_sql}),
    sizes AS (
        SELECT post_id, count(*) AS n, sum(tf) AS total, sum(tf * idf) AS mass, sqrt(sum((tf * idf) ** 2)) AS norm
        FROM bags GROUP BY post_id
    ),
    shared AS (
        SELECT a.post_id AS post_a, b.post_id AS post_b, count(*) AS n, sum(least(a.tf, b.tf)) AS total,
               sum(least(a.tf, b.tf) * a.idf) AS mass, sum(a.tf * a.idf * b.tf * b.idf) AS dot
        FROM bags a JOIN bags b USING (term_id) WHERE {pair_condition} GROUP BY ALL
    )
    SELECT post_a, post_b, s.n::INT AS n_shared, (a.n + b.n - s.n)::INT AS n_either, s.n / n_either AS jaccard,
           s.total / (a.total + b.total - s.total) AS minmax,
           s.mass / nullif(a.mass + b.mass - s.mass, 0) AS weighted_minmax, dot / nullif(a.norm * b.norm, 0) AS cosine
    FROM shared s JOIN sizes a ON a.post_id = post_a JOIN sizes b ON b.post_id = post_b
    """


_FIRST_POST_ID = "(SELECT min(post_id) FROM posts)"

SIMILARITY_SCORES = f"""
WITH masses AS MATERIALIZED (SELECT post_id, sum(tf * idf) AS mass FROM ({ENCODED_POSTS}) GROUP BY post_id),
others AS (
    SELECT post_id, mass, (SELECT mass FROM masses WHERE post_id = {_FIRST_POST_ID}) AS query_mass
    FROM posts LEFT JOIN masses USING (post_id) WHERE post_id <> {_FIRST_POST_ID}
)
SELECT post_id, CASE WHEN mass > 0 AND query_mass > 0 THEN coalesce(cosine, 0) END AS cosine,
       CASE WHEN coalesce(mass, query_mass) IS NOT NULL THEN coalesce(jaccard, 0) END AS jaccard,
       CASE WHEN coalesce(mass, query_mass) IS NOT NULL THEN coalesce(minmax, 0) END AS minmax,
       CASE WHEN mass > 0 OR query_mass > 0 THEN coalesce(weighted_minmax, 0) END AS weighted_minmax
FROM others LEFT JOIN ({_scores(ENCODED_POSTS, f"a.post_id = {_FIRST_POST_ID}")}) ON post_b = post_id
"""

BEST_MATCH = f"""
SELECT measure, {_FIRST_POST_ID} AS query_id, post_id, score, text
FROM ({SIMILARITY_SCORES}) UNPIVOT (score FOR measure IN (cosine, jaccard, minmax)) JOIN posts USING (post_id)
QUALIFY row_number() OVER (PARTITION BY measure ORDER BY round(score, 9) DESC, post_id) = 1
"""

HOLDOUT_SCORES = _scores(HOLDOUT_BAGS, "a.side = 'query' AND b.side = 'base'")

COSINE_SEARCH = f"""
SELECT post_a AS query_id, post_b AS post_id, cosine,
       (row_number() OVER (PARTITION BY post_a ORDER BY round(cosine, 9) DESC, post_b))::INT AS rank
FROM ({HOLDOUT_SCORES}) WHERE cosine > 0 QUALIFY rank <= 3
"""

OVERLAP_SEARCH = f"""
SELECT measure, post_a AS query_id, post_b AS post_id, score,
       (row_number() OVER (PARTITION BY measure, post_a ORDER BY score DESC, post_b))::INT AS rank
FROM ({HOLDOUT_SCORES}) UNPIVOT (score FOR measure IN (jaccard, minmax)) QUALIFY rank <= 3
"""

SIMILAR_PAIRS = f"""
SELECT * EXCLUDE (cosine) FROM ({_scores(ENCODED_POSTS, "a.post_id < b.post_id")}) WHERE jaccard >= 0.5
"""
