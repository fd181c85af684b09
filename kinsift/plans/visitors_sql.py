"""DuckDB reference queries for the visitor jobs that produce exact results."""

HISTOGRAM = "SELECT visitor_id, count(*) AS n_visits FROM visits GROUP BY visitor_id"

MULTISET_UPDATE = """
WITH requests AS (
    SELECT visitor_id, count(*) FILTER (visited_at < TIMESTAMPTZ '2024-04-01 00:00:00+00') AS n_inserted,
           count(*) - n_inserted AS asked
    FROM visits WHERE visitor_id IS NOT NULL AND visited_at IS NOT NULL GROUP BY visitor_id
)
SELECT visitor_id, n_inserted, least(n_inserted, asked) AS n_deleted, asked - n_deleted AS n_missed,
       n_inserted - n_deleted AS n_left, n_left > 0 AS is_member
FROM requests
"""

_METHODS = "(VALUES ('division'), ('multiplication'), ('universal')) AS methods(method)"
_SETTINGS = "(VALUES (281, 104729), (1000000, 4294967291)) AS settings(m, p)"

_LOADS = f"""
WITH keys AS (
    SELECT visitor_id::HUGEINT AS x, (sqrt(5) - 1) / 2 * visitor_id AS scaled, n_visits
    FROM ({HISTOGRAM}) WHERE visitor_id IS NOT NULL
)
SELECT method, m, CASE method
    WHEN 'division' THEN ((x % m + m) % m)::INT
    WHEN 'multiplication' THEN floor(m * (scaled - floor(scaled)))::INT
    ELSE (((48271 * x + 11213) % p + p) % p % m)::INT END AS bucket, count(*) AS n_keys, sum(n_visits) AS n_rows
FROM keys, {_METHODS}, {_SETTINGS} GROUP BY ALL
"""

BUCKET_LOADS = f"""
SELECT method, bucket, coalesce(n_keys, 0) AS n_keys, coalesce(n_rows, 0)::BIGINT AS n_rows
FROM (SELECT method, 281 AS m, unnest(range(281))::INT AS bucket FROM {_METHODS})
LEFT JOIN ({_LOADS}) USING (method, m, bucket)
"""

COLLISION_REPORT = f"""
WITH observed AS (
    SELECT method, m, coalesce(sum(n_keys), 0)::BIGINT AS n, count(bucket) AS used_buckets,
           coalesce(max(n_keys), 0) AS max_load
    FROM (SELECT * FROM {_METHODS}, {_SETTINGS}) LEFT JOIN ({_LOADS}) USING (method, m) GROUP BY ALL
)
SELECT method, m AS n_buckets, n AS n_keys, used_buckets, max_load, n - used_buckets AS collisions,
       n - m * (1 - ((m - 1) / m) ** n) AS expected_collisions,
       1 - coalesce(list_product(list_transform(range(least(n, m + 1)), lambda i: (m - i) / m)), 1) AS p_collision,
       1 - exp(-(n ** 2) / (2 * m)) AS p_collision_approx
FROM observed
"""

EXACT_MOMENTS = f"""
SELECT count(*) AS n_distinct, coalesce(sum(c), 0)::DECIMAL(38, 0) AS moment1,
       coalesce(sum(c * c), 0)::DECIMAL(38, 0) AS moment2, coalesce(sum(c * c * c), 0)::DECIMAL(38, 0) AS moment3
FROM (SELECT n_visits::HUGEINT AS c FROM ({HISTOGRAM}) WHERE visitor_id IS NOT NULL)
"""

RUNNING_MOMENTS = """
WITH arrivals AS (
    SELECT seq, (row_number() OVER (PARTITION BY visitor_id ORDER BY seq))::HUGEINT AS c, c - 1 AS b
    FROM visits WHERE visitor_id IS NOT NULL
)
SELECT seq, (sum(c - b) OVER prefix)::DECIMAL(38, 0) AS moment1,
       (sum(c * c - b * b) OVER prefix)::DECIMAL(38, 0) AS moment2,
       (sum(c * c * c - b * b * b) OVER prefix)::DECIMAL(38, 0) AS moment3
FROM arrivals WINDOW prefix AS (ORDER BY seq)
"""
