"""DuckDB reference queries for the post text jobs."""

from kinsift.plans.files_sql import STOP_WORDS, WHITE_SPACE


def _lemmas(relation: str) -> str:
    return rf"""
    WITH split AS (
        SELECT post_id, regexp_extract_all(
            lower(regexp_replace(text, '[^\pL\pN{WHITE_SPACE}]', '', 'g')), '[^{WHITE_SPACE}]+'
        ) AS words FROM {relation}
    )
    SELECT post_id, place, coalesce(CASE
        WHEN tag IN ('JJ', 'JJR', 'JJS') THEN lemmas.adjective
        WHEN tag IN ('VB', 'VBD', 'VBG', 'VBN', 'VBP', 'VBZ') THEN lemmas.verb
        WHEN tag IN ('RB', 'RBR', 'RBS') THEN lemmas.adverb
        ELSE lemmas.noun END, word) AS lemma
    FROM (SELECT post_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    LEFT JOIN lexicon USING (word)
    """


def _term_counts_sql(relation: str) -> str:
    return rf"""
    SELECT post_id, term, count(*)::INT AS tf
    FROM (
        SELECT post_id, unnest(regexp_extract_all(regexp_replace(lemma, '\p{{Nd}}', '', 'g'), '[\pL\pN_]+')) AS term
        FROM ({_lemmas(relation)})
    )
    WHERE length(term) >= 3 AND term NOT IN ({STOP_WORDS}) GROUP BY post_id, term
    """


def _vocabulary_sql(relation: str) -> str:
    return f"""
    SELECT term, (row_number() OVER (ORDER BY sum(tf) DESC, term) - 1)::INT AS term_id, sum(tf)::BIGINT AS occurrences,
           count(*) AS n_posts, ln((SELECT count(*) FROM {relation}) / count(*)) AS idf
    FROM ({_term_counts_sql(relation)}) GROUP BY term QUALIFY term_id < 5000
    """


WORD_COUNTS = """
SELECT word, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, word) AS rank
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM posts) GROUP BY word
"""

PARAGRAPH_COUNTS = r"""
WITH split AS (
    SELECT post_id, string_split(coalesce(text, ''), chr(10)) AS lines,
           list_transform(lines, lambda line: regexp_matches(line, '[^ \t\r]')) AS filled
    FROM posts
)
SELECT post_id, len(list_filter(filled, lambda own, i: own AND (i = 1 OR NOT filled[i - 1])))::INT AS n_paragraphs
FROM split
"""

SUBSTRING_COUNTS = r"""
WITH split AS (SELECT post_id, regexp_extract_all(text, '[\pL\pN]') AS characters FROM posts),
characters AS (SELECT post_id, unnest(characters) AS c, generate_subscripts(characters, 1) AS place FROM split),
starts AS (
    SELECT string_agg(c, '') OVER next_ten AS ahead FROM characters
    WINDOW next_ten AS (PARTITION BY post_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
)
SELECT ahead[1:n] AS fragment, n::INT AS n_chars, count(*) AS occurrences
FROM (SELECT ahead, unnest(range(5, length(ahead) + 1)) AS n FROM starts) GROUP BY ALL
"""

LEMMATIZED_TEXT = f"""
SELECT post_id, coalesce(string_agg(lemma, ' ' ORDER BY place), '') AS lemmatized, count(lemma)::INT AS n_words
FROM posts LEFT JOIN ({_lemmas("posts")}) USING (post_id) GROUP BY post_id
"""

TERM_COUNTS = _term_counts_sql("posts")

VOCABULARY = _vocabulary_sql("posts")

ENCODED_POSTS = f"SELECT post_id, term_id, term, tf, idf FROM ({TERM_COUNTS}) JOIN ({VOCABULARY}) USING (term)"

BAGS = f"SELECT post_id, term_id, term, tf, tf * idf AS tfidf FROM ({ENCODED_POSTS})"

HOLDOUT_SPLIT = """
SELECT post_id,
       CASE WHEN row_number() OVER (ORDER BY md5('2021:' || post_id), post_id) <= 95 * count(*) OVER () // 100
            THEN 'base' ELSE 'query' END AS side
FROM posts
"""

_BASE_POSTS = (
    f"(SELECT * FROM posts JOIN ({HOLDOUT_SPLIT}) USING (post_id) WHERE side = 'base')"
)

HOLDOUT_BAGS = f"""
SELECT post_id, term_id, side, term, tf, idf
FROM ({TERM_COUNTS}) JOIN ({_vocabulary_sql(_BASE_POSTS)}) USING (term) JOIN ({HOLDOUT_SPLIT}) USING (post_id)
"""

EXPANDED_BAGS = f"""
SELECT post_id, term_id, unnest(generate_series(1, tf))::INT AS copy_no, idf AS weight FROM ({HOLDOUT_BAGS})
"""

POSTING_LISTS = f"""
SELECT term_id, post_id, term, row_number() OVER (PARTITION BY term_id ORDER BY post_id) - 1 AS position,
       count(*) OVER (PARTITION BY term_id) AS list_length
FROM ({ENCODED_POSTS})
"""

_SEARCHES = "(SELECT line_id AS post_id, line AS text FROM list_lines WHERE file_name = 'searches.txt')"

_KEYWORD_MATCHES = f"""
WITH bags AS (SELECT *, sqrt(sum(tfidf ** 2) OVER (PARTITION BY post_id)) AS norm FROM ({BAGS})),
searches AS (
    SELECT post_id AS search_id, term, tf * idf AS weight, sqrt(sum(weight ** 2) OVER (PARTITION BY post_id)) AS norm
    FROM ({_term_counts_sql(_SEARCHES)}) JOIN ({VOCABULARY}) USING (term)
)
SELECT search_id, post_id, count(*)::INT AS matched_terms,
       sum(weight * tfidf) / nullif(any_value(searches.norm * bags.norm), 0) AS cosine
FROM searches JOIN bags USING (term) GROUP BY search_id, post_id
"""

KEYWORD_SEARCH = f"""
SELECT search_id, post_id, matched_terms,
       row_number() OVER (PARTITION BY search_id ORDER BY matched_terms DESC, post_id) AS rank
FROM ({_KEYWORD_MATCHES})
"""

_EXAMPLE_TEXTS = """(
SELECT 1 AS post_id, 'mevrin moglai tozaister sabrisem' AS text
UNION ALL SELECT 2, 'Plaidizoven, thithaplul ledrin qqzyx'
)"""

TEXT_SEARCH = f"""
WITH hits AS (
    SELECT searches.post_id AS search_no, bags.post_id, count(*)::INT AS matched_terms
    FROM ({_term_counts_sql(_EXAMPLE_TEXTS)}) searches JOIN ({BAGS}) bags USING (term) GROUP BY ALL
)
SELECT hits.*, row_number() OVER (PARTITION BY search_no ORDER BY matched_terms DESC, post_id) AS rank, text
FROM hits JOIN posts USING (post_id)
"""

KEYWORD_COSINE_RANKING = f"""
SELECT *, (row_number() OVER (PARTITION BY search_id ORDER BY round(cosine, 9) DESC, post_id))::INT AS rank
FROM ({_KEYWORD_MATCHES}) WHERE cosine > 0 QUALIFY rank <= 10
"""
