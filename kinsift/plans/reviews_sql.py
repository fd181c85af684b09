"""DuckDB reference queries for the review jobs."""

from kinsift.plans.files_sql import STOP_WORDS

_WORDS = f"""
WITH split AS (SELECT line_id, string_split(lower(split_part(line, '*', 1)), ' ') AS pieces FROM review_lines),
pieces AS (SELECT line_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM split),
words AS (
    SELECT line_id, place, regexp_replace(piece, '[[:punct:]]', '', 'g') AS word
    FROM pieces WHERE piece NOT IN ({STOP_WORDS})
)
SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY place) - 1)::INT AS position, word
FROM words WHERE word <> ''
"""

REVIEW_TOKENS = f"""
SELECT line_id, coalesce(string_agg(word, ' ' ORDER BY position), '') AS tokens, count(word)::INT AS n_tokens
FROM review_lines LEFT JOIN ({_WORDS}) USING (line_id) GROUP BY line_id
"""

FREQUENT_WORDS = f"""
SELECT word, count(*) AS occurrences, (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS rank
FROM ({_WORDS}) GROUP BY word QUALIFY rank <= 10
"""

WORD_SENTIMENT = f"""
SELECT line_id, position, word,
       CASE WHEN valence < 0 THEN 'Negative' WHEN valence > 0 AND NOT isnan(valence) THEN 'Positive'
            ELSE 'Neutral' END AS sentiment
FROM ({_WORDS}) LEFT JOIN lexicon USING (word)
"""

SENTIMENT_SUMMARY = f"""
SELECT CASE WHEN line LIKE '%*%*%' THEN string_split(line, '*')[-1] END AS product,
       count(DISTINCT line_id) AS n_reviews, count(*) FILTER (sentiment = 'Positive') AS n_positive,
       count(*) FILTER (sentiment = 'Neutral') AS n_neutral, count(*) FILTER (sentiment = 'Negative') AS n_negative
FROM review_lines LEFT JOIN ({WORD_SENTIMENT}) USING (line_id) GROUP BY 1
"""
