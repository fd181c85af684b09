"""DuckDB reference query for the quote matching job."""

from kinsift.plans.files_sql import STOP_WORDS


def _token_sets_sql(json_path: str) -> str:
    return f"""
    SELECT *, count(*) OVER (PARTITION BY message_id) AS size FROM (
        SELECT DISTINCT message_id,
               unnest(string_split(regexp_replace(lower(record ->> '{json_path}'), '[[:punct:]]', '', 'g'), ' ')) AS token
        FROM (SELECT message_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS record FROM feed_messages)
        WHERE json_type(record, '{json_path}') = 'VARCHAR'
    )
    WHERE token <> '' AND token NOT IN ({STOP_WORDS})
    """


QUOTE_SOURCES = f"""
SELECT quotes.message_id AS quoting_id, messages.message_id AS source_id,
       1 - count(*) / (quotes.size + messages.size - count(*)) AS distance
FROM ({_token_sets_sql("$.quoted.text")}) quotes JOIN ({_token_sets_sql("$.text")}) messages USING (token)
WHERE quoting_id <> source_id GROUP BY quoting_id, source_id, quotes.size, messages.size HAVING distance < 0.5
"""
