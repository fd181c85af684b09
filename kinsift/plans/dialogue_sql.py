"""DuckDB reference queries for the transcript jobs."""

from kinsift.plans.files_sql import STOP_WORDS

_MAIN_SPEAKER_LINES = "SELECT * FROM dialogue WHERE speaker IN ('Zorvik', 'Plimmet', 'Odrane', 'Hesko', 'Tavrila')"

SPEAKER_COUNTS = (
    f"SELECT speaker, count(*) AS n_lines FROM ({_MAIN_SPEAKER_LINES}) GROUP BY speaker"
)

_TOKENS = f"""
WITH split AS (
    SELECT line_id, speaker, string_split(regexp_replace(lower(line), '[[:punct:]]', '', 'g'), ' ') AS pieces
    FROM ({_MAIN_SPEAKER_LINES})
)
SELECT * FROM (SELECT line_id, speaker, unnest(pieces) AS term, generate_subscripts(pieces, 1) AS place FROM split)
WHERE term <> '' AND term NOT IN ({STOP_WORDS})
"""

LINE_TOKENS = f"""
SELECT line_id, speaker, string_agg(term, ' ' ORDER BY place) AS tokens, count(*)::INT AS n_tokens
FROM ({_TOKENS}) GROUP BY line_id, speaker
"""

TERM_VECTORS = f"""
WITH tokens AS ({_TOKENS}),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_id
    FROM tokens GROUP BY term QUALIFY term_id < 3000
)
SELECT DISTINCT line_id, term_id, term, speaker FROM tokens JOIN vocabulary USING (term)
"""


def _distances_sql(pair_condition: str) -> str:
    return f"""
    WITH terms AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY line_id) AS n FROM ({TERM_VECTORS}))
    SELECT a.line_id AS line_a, b.line_id AS line_b, a.speaker AS speaker_a, b.speaker AS speaker_b,
           1 - count(*) / (any_value(a.n + b.n) - count(*)) AS distance
    FROM terms a JOIN terms b USING (term_id) WHERE {pair_condition} GROUP BY ALL
    """


SIMILAR_LINES = (
    f"SELECT * FROM ({_distances_sql('true')}) WHERE distance > 0 AND distance < 0.5"
)

SPEAKER_AGREEMENT = f"""
SELECT speaker_a = speaker_b AS same_speaker, count(*) AS n_pairs FROM ({SIMILAR_LINES}) GROUP BY ALL
"""

NEAREST_LINES = f"""
WITH nearest AS (
    SELECT line_b AS line_id, distance
    FROM ({_distances_sql("a.line_id = (SELECT min(line_id) FROM terms WHERE line_id >= 170)")})
    ORDER BY distance, line_b LIMIT 50
)
SELECT line_id, speaker, line, distance, (row_number() OVER (ORDER BY distance, line_id))::INT AS rank
FROM nearest JOIN dialogue USING (line_id) WHERE distance > 0
"""

NEIGHBOR_SPEAKERS = (
    f"SELECT speaker, count(*) AS n_lines FROM ({NEAREST_LINES}) GROUP BY speaker"
)
