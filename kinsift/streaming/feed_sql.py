"""DuckDB reference queries for the final results of the feed jobs. Timestamps are in UTC."""

from kinsift.plans.actions_sql import parse_timestamp_sql

_MESSAGES = f"""
SELECT message_id, record ->> '$.text' AS text, {parse_timestamp_sql("record ->> '$.created_at'")} AS created_at
FROM (SELECT message_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS record FROM feed_messages)
WHERE json_type(record, '$.text') = 'VARCHAR'
"""

PUBLISHED_TEXTS = rf"""
SELECT message_id, text, strlen(text)::INT AS n_bytes
FROM ({_MESSAGES}) WHERE regexp_matches(lower(text), '#velmorik([^\pL\pN_]|$)')
"""

HASHTAG_RANKING = f"""
SELECT hashtag, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, hashtag) AS rank
FROM (SELECT unnest(string_split(text, ' ')) AS hashtag FROM ({PUBLISHED_TEXTS}))
WHERE contains(hashtag, '#') GROUP BY hashtag
"""

HOURLY_HASHTAGS = f"""
WITH pieces AS (
    SELECT date_trunc('hour', created_at) AS window_start, unnest(string_split(text, ' ')) AS hashtag
    FROM (SELECT DISTINCT * FROM ({_MESSAGES})) WHERE created_at IS NOT NULL
)
SELECT window_start, hashtag, count(*) AS occurrences,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, hashtag))::INT AS rank
FROM pieces WHERE contains(hashtag, '#') GROUP BY window_start, hashtag QUALIFY rank <= 10
"""
