"""DuckDB reference queries for the player jobs."""

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'


def _number(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '-?[0-9]{{1,9}}') THEN TRY_CAST({field} AS INT) END"


LOADED_PLAYERS = f"""
WITH records AS (
    SELECT line_id, list_transform(
        regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1),
        lambda raw: nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
    ) AS f
    FROM player_lines WHERE regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN},){{16}}')
)
SELECT line_id, f[3] AS short_name, {_number("f[5]")} AS age, {_number("f[7]")} AS height_cm,
       {_number("f[8]")} AS weight_kg, f[9] AS nationality, f[10] AS club, {_number("f[13]")}::BIGINT AS value_eur,
       f[16] AS preferred_foot
FROM records WHERE f[1] IS DISTINCT FROM 'player_id'
"""

NATIONALITY_RANKING = f"""
WITH records AS (
    SELECT string_split(line, ',') AS f FROM player_lines
    WHERE line <> (SELECT arg_min(line, line_id) FROM player_lines)
)
SELECT f[9] AS nationality, count(*) AS n_players, row_number() OVER (ORDER BY count(*) DESC, f[9]) AS rank
FROM records WHERE {" AND ".join(f"{_number(f'f[{index}]')} IS NOT NULL" for index in (5, 7, 8, 11))}
GROUP BY f[9]
"""

CLUB_RANKING = f"""
SELECT club, count(*) AS n_players, sum(value_eur)::BIGINT AS total_value, avg(age) AS mean_age,
       row_number() OVER (ORDER BY sum(value_eur) DESC NULLS LAST, club NULLS LAST) AS rank
FROM ({LOADED_PLAYERS}) GROUP BY club
"""

TOP_VALUED = f"""
SELECT line_id, short_name, age, nationality, club, value_eur,
       (row_number() OVER (ORDER BY value_eur DESC NULLS LAST, line_id))::INT AS rank
FROM ({LOADED_PLAYERS}) QUALIFY rank <= 5
"""

VETERANS = f"""
WITH profiles AS (SELECT line_id, short_name, age, nationality, club, value_eur FROM ({LOADED_PLAYERS}))
SELECT 'over_35' AS selection, * FROM profiles WHERE age > 35
UNION ALL SELECT 'club_over_30', * FROM profiles WHERE age > 30 AND club = 'Varnhold Rovers'
"""

DERIVED_COLUMNS = f"""
SELECT line_id, short_name, age, value_eur AS value_euros, value_eur * 20 AS value_pesos,
       age::BIGINT * 12 AS age_months, age::BIGINT * 365 AS age_days, age::BIGINT * age AS age_squared,
       (age::HUGEINT * age * age)::DECIMAL(38, 0) AS age_cubed
FROM ({LOADED_PLAYERS})
"""

EXPORT_TOTALS = f"""
SELECT count(*) AS n_rows, count(value_eur) AS n_valued, sum(value_eur)::BIGINT AS total_value,
       max(value_eur) AS max_value
FROM ({LOADED_PLAYERS})
"""
