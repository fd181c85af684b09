"""DuckDB SQL reference queries for the action jobs. All timestamps are UTC."""


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a zero-padded timestamp such as 2024-03-25T10:00:00Z, yielding null for anything else."""
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ') END"


LOADED_EVENTS = f"""
WITH objects AS (SELECT file_name, CASE WHEN json_valid(line) THEN line::JSON END AS record FROM action_lines)
SELECT file_name,
       CASE WHEN json_type(record, '$.time') IN ('BIGINT', 'UBIGINT')
            THEN TRY(make_timestamp((record ->> '$.time')::BIGINT * 1000000))
            ELSE {parse_timestamp_sql("record ->> '$.time'")} END AS event_time,
       CASE WHEN json_type(record, '$.action') = 'VARCHAR' THEN record ->> '$.action' END AS action
FROM objects WHERE json_type(record) = 'OBJECT'
"""

HOURLY_COUNTS = f"""
SELECT action, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       strftime(window_start + INTERVAL 1 HOUR, '%b-%d %H:%M') AS label, count(*) AS n_actions
FROM (SELECT action, date_trunc('hour', event_time) AS window_start FROM ({LOADED_EVENTS}))
WHERE window_start IS NOT NULL GROUP BY action, window_start
"""
