"""DuckDB reference query for bucketing URLs by polynomial hash."""

STRING_BUCKETS = """
WITH numbered AS (
    SELECT url, list_reduce(
        list_transform(list_reverse(regexp_extract_all(url, '(?s).')), lambda c: unicode(c)::BIGINT),
        lambda total, c: (total * 11 + c) % 104729, 0::BIGINT
    ) AS x
    FROM (SELECT DISTINCT url FROM visits WHERE url IS NOT NULL)
)
SELECT url, ((48271 * x + 11213) % 104729 % 281)::INT AS bucket, count(*) OVER (PARTITION BY bucket) AS bucket_load
FROM numbered
"""
