"""DuckDB reference queries for the exact (non-approximate) image jobs."""

IMAGE_WORDS = r"""
WITH lines AS (
    SELECT path[7:-5] AS image_id, unnest(string_split(content, chr(10))[3:]) AS line
    FROM image_files WHERE path LIKE 'words/%.txt'
),
fields AS (SELECT image_id, regexp_extract(line, '[^ \t\r]+') AS field FROM lines)
SELECT image_id, TRY_CAST(field AS INT) AS word_id, count(*)::INT AS n_features, image_id[6:] || '.jpg' AS photo_name
FROM fields WHERE regexp_full_match(field, '[0-9]+') AND TRY_CAST(field AS INT) BETWEEN 1 AND 1000000 GROUP BY ALL
"""

QUERY_FILES = rf"""
WITH queries AS (
    SELECT path AS query_path, nullif(regexp_extract(content, '[^ \t\r\n]+'), '') AS image_id
    FROM image_files WHERE path LIKE 'queries/%query.txt%'
)
SELECT query_path, image_id, path IS NOT NULL AS has_image, coalesce(n, 0)::INT AS n_words
FROM queries LEFT JOIN image_files ON path = 'words/' || image_id || '.txt'
LEFT JOIN (SELECT image_id, count(*) AS n FROM ({IMAGE_WORDS}) GROUP BY image_id) USING (image_id)
"""

WORD_UNIVERSE = f"""
SELECT word_id, count(*) AS n_images, sum(n_features)::BIGINT AS n_features FROM ({IMAGE_WORDS}) GROUP BY word_id
"""

OVERLAPS = f"""
WITH words AS MATERIALIZED (
    SELECT *, count(*) OVER own AS n, sum(n_features) OVER own AS total
    FROM ({IMAGE_WORDS}) WINDOW own AS (PARTITION BY image_id)
),
shared AS (
    SELECT a.image_id AS image_a, b.image_id AS image_b, count(*)::INT AS n_shared, any_value(a.n + b.n) AS n,
           sum(least(a.n_features, b.n_features)) AS smaller, any_value(a.total + b.total) AS total
    FROM words a JOIN words b USING (word_id) GROUP BY ALL
)
SELECT image_a, image_b, n_shared, (n - n_shared)::INT AS n_either, n_shared / n_either AS jaccard,
       smaller / (total - smaller) AS minmax
FROM shared
"""

SIMILAR_IMAGES = (
    f"SELECT * FROM ({OVERLAPS}) WHERE image_a < image_b AND jaccard >= 0.25"
)

BUSIEST_QUERY = f"""
WITH matches AS MATERIALIZED (
    SELECT query_path, image_b AS image_id, image_b[6:] || '.jpg' AS photo_name, jaccard
    FROM ({QUERY_FILES}) JOIN ({OVERLAPS}) ON image_id = image_a WHERE jaccard >= 0.25
)
SELECT *, (row_number() OVER (ORDER BY jaccard DESC, image_id))::INT AS rank FROM matches
WHERE query_path = (SELECT query_path FROM matches GROUP BY query_path ORDER BY count(*) DESC, query_path LIMIT 1)
"""
