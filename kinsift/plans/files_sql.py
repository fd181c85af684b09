"""DuckDB reference queries for list file entries."""

# Characters with the Unicode White_Space property, for use inside a regex character class.
WHITE_SPACE = r"\t-\r\x{85}\p{Z}"

LIST_ENTRIES = f"""
SELECT file_name, entry, count(*) AS n_lines
FROM (SELECT file_name, regexp_replace(line, '[{WHITE_SPACE}]+$', '') AS entry FROM list_lines)
WHERE entry <> '' GROUP BY file_name, entry
"""

STOP_WORDS = f"SELECT entry FROM ({LIST_ENTRIES}) WHERE file_name = 'stop_words.txt'"
