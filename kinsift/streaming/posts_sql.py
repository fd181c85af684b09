"""DuckDB reference query for the final term statistics of the streaming inverted index."""

from kinsift.plans.post_text_sql import TERM_COUNTS

TERM_STATISTICS = f"""
SELECT term, sum(tf)::BIGINT AS occurrences, count(*) AS n_posts, min(post_id) AS first_post_id,
       max(post_id) AS last_post_id, ln((SELECT count(*) FROM posts) / count(*)) AS idf
FROM ({TERM_COUNTS}) GROUP BY term
"""
