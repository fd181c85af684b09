"""Tests for raw file ingestion, quarantine output, exports and binary vector files."""

import json
import struct
from pathlib import Path

import pytest
from pyspark.sql.functions import array, col, lit

from kinsift.plans import actions, files, players, players_sql
from kinsift.plans.images import image_feature_load
from kinsift.plans.vectors import vector_exact_neighbors
from kinsift.sources import vector_files
from kinsift.sources.catalog import SCHEMAS, read_table
from kinsift.sources.csv_files import write_indexed_csv
from kinsift.sources.events import REASON_INVALID_JSON, parse_actions, parse_messages
from kinsift.sources.sinks import CallbackSink
from tests import odd_rows
from tests.support import assert_same_rows, rows, sql


def write_files(directory, contents):
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(directory)


def record(*values, kind="f", width=None):
    return struct.pack(
        f"<i{len(values)}{kind}", len(values) if width is None else width, *values
    )


def saved(spark, path):
    return rows(spark.read.parquet(str(path)))


def test_read_table_loads_raw_files_with_catalog_schema(spark, tmp_path):
    contents = {
        "player_lines/b.csv": "\r\nlast",
        "player_lines/a.csv": "first\nsécond\n",
        "review_lines/reviews.txt": "fine*5*Kettle\n",
        "action_lines/day.json": "{}\n",
        "image_files/words/set1 é.txt": "1\n2\r\n3",
        "image_files/queries/x_query.txt": "set1",
        "base_vectors/base.fvecs": record(1, 2) + record(3, 4),
        "dialogue/lines.csv": 'a,b,c,d,e,f\n1,2,3,Pilot,Hesko,"two\nlines"\n',
        "posts/posts.json": json.dumps({"post_id": 4, "text": "hello"}),
    }
    source = write_files(tmp_path / "raw files", contents)
    expected = {
        "player_lines": [
            (0, "a.csv", "first"),
            (1, "a.csv", "sécond"),
            (2, "b.csv", ""),
            (3, "b.csv", "last"),
        ],
        "review_lines": [(0, "fine*5*Kettle")],
        "action_lines": [("day.json", "{}")],
        "image_files": [
            ("queries/x_query.txt", "set1"),
            ("words/set1 é.txt", "1\n2\r\n3"),
        ],
        "base_vectors": [(0, [1.0, 2.0]), (1, [3.0, 4.0])],
        "dialogue": [(1, 2, 3, "Pilot", "Hesko", "two\nlines")],
        "posts": [(4, "hello", None)],
    }
    for name, expected_rows in expected.items():
        df = read_table(spark, source, name)
        assert df.dtypes == spark.createDataFrame([], SCHEMAS[name]).dtypes
        assert sorted(rows(df)) == expected_rows
    with pytest.raises(FileNotFoundError, match="visits"):
        read_table(spark, source, "visits")


def test_read_table_keeps_empty_image_files(spark, tmp_path):
    source = write_files(
        tmp_path,
        {"image_files/words/set1_a.txt": "", "image_files/words/set1_b.txt": "x"},
    )
    assert dict(rows(read_table(spark, source, "image_files"))) == {
        "words/set1_a.txt": "",
        "words/set1_b.txt": "x",
    }


def test_player_load_accounts_for_every_line_after_rerun(spark, odd_source, tmp_path):
    for _ in range(2):
        players.player_csv_load(spark, odd_source, str(tmp_path))
    rejected = sorted(saved(spark, tmp_path / "quarantine"))
    assert [row.reason for row in rejected] == ["unclosed quote"] + [
        "not 16 fields"
    ] * 3
    assert all(row.line == odd_rows.PLAYER_LINES[row.line_id // 3] for row in rejected)
    assert len(saved(spark, tmp_path / "players")) + len(rejected) + 3 == len(
        odd_rows.PLAYER_LINES
    )


def test_nationality_ranking_counts_or_quarantines_player_lines(
    spark, odd_source, tmp_path
):
    n_counted = sum(
        row.n_players
        for row in rows(
            players.player_nationality_ranking(spark, odd_source, str(tmp_path))
        )
    )
    rejected = saved(spark, tmp_path / "quarantine")
    # A quoted comma shifts the subsequent fields, so the club ends up in the rating column.
    parse_errors = {f"{field} is not a whole number" for field in ("age", "overall")}
    assert {row.reason for row in rejected} == {"too few fields", *parse_errors}
    assert n_counted + len(rejected) + 2 == len(odd_rows.PLAYER_LINES)


def test_every_action_line_is_loaded_or_quarantined(spark, odd_source, tmp_path):
    n_loaded = actions.action_json_load(spark, odd_source, str(tmp_path)).count()
    rejected = [
        (row.file_name, row.line) for row in saved(spark, tmp_path / "quarantine")
    ]
    assert sorted(rejected) == sorted(odd_rows.TABLES["action_lines"][n_loaded:])


def test_feature_lines_without_valid_word_id_are_quarantined(
    spark, odd_source, tmp_path
):
    image_feature_load(spark, odd_source, str(tmp_path))
    rejected = saved(spark, tmp_path / "quarantine")
    assert {row.path for row in rejected} == {"words/set1_b.txt"}
    assert sorted(row.line for row in rejected) == [
        "-4 0",
        "0 0",
        "1000001 0",
        "5x 0",
        "99999999999",
        "٣ 0",
    ]


def test_invalid_vectors_are_quarantined_with_reason(spark, odd_source, tmp_path):
    vector_exact_neighbors(spark, odd_source, str(tmp_path))
    reasons = [
        row.reason
        for row in sorted(saved(spark, tmp_path / "unusable"))
        if row.table == "base_vectors"
    ]
    assert (
        reasons
        == ["not 128 values"] * 3 + ["null value"] + ["NaN or infinite value"] * 3
    )


def test_results_are_registered_as_views(spark, odd_source):
    ranking = sorted(
        rows(players.club_value_ranking(spark, odd_source)), key=lambda row: row.rank
    )
    assert rows(players.most_valuable_clubs(spark)) == [row[:-1] for row in ranking[:5]]
    hourly_counts = rows(actions.action_hourly_counts(spark, odd_source))
    assert (
        rows(spark.sql("SELECT * FROM action_counts ORDER BY window_start, action"))
        == hourly_counts
    )


def test_callback_sink_export_is_complete_and_idempotent(spark, odd_source, tmp_path):
    output_dir = str(tmp_path)

    def write_batch(batch):
        for row in batch:
            Path(output_dir, str(row.line_id)).write_text(str(row.value_eur or 0))

    for _ in range(2):
        totals = rows(
            players.export_players(
                players.read_players(spark, odd_source), CallbackSink(write_batch)
            )
        )
    assert totals == sql(odd_source, players_sql.EXPORT_TOTALS)
    values = [int(file.read_text()) for file in tmp_path.iterdir()]
    assert (len(values), sum(values)) == (totals[0].n_rows, totals[0].total_value)


def test_indexed_csv_round_trips_special_characters(spark, tmp_path):
    texts = [
        'a,"b"',
        " x ",
        "\t",
        "\n",
        "a\r\nb\rc\nd",
        "\\",
        '\\"',
        '"',
        '""',
        "#",
        "😀",
        "\x00",
        "null",
        "",
        None,
    ]
    data = [(2**40 + i, text, i, text) for i, text in enumerate(texts)]
    write_indexed_csv(
        spark.createDataFrame(data, "id bigint, first string, n int, last string"),
        str(tmp_path),
    )
    assert all(
        file.read_text().startswith(",id,first,n,last\n")
        for file in tmp_path.glob("*.csv")
    )
    loaded_df = files.load_indexed_csv(spark, str(tmp_path))
    assert loaded_df.dtypes == [
        ("id", "bigint"),
        ("first", "string"),
        ("n", "int"),
        ("last", "string"),
    ]
    assert sorted(rows(loaded_df)) == [
        (key, text or None, i, text or None) for key, text, i, _ in data
    ]


def test_explicit_schema_preserves_numeric_strings(spark, tmp_path):
    data = [(1, "007", None), (2, "1e3", None)]
    schema = "id bigint, name string, n int"
    write_indexed_csv(spark.createDataFrame(data, schema), str(tmp_path))
    loaded_df = files.load_indexed_csv(spark, str(tmp_path), schema)
    assert (
        loaded_df.dtypes == [("id", "bigint"), ("name", "string"), ("n", "int")]
        and sorted(rows(loaded_df)) == data
    )


def test_vector_loader_reads_byte_ranges_and_quarantines_corrupt_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_files, "RANGE_BYTES", 30)
    # The corrupt records are synthetic.
    contents = {
        "a.fvecs": b"".join(record(n, 4) for n in range(7))
        + record(9, 9, width=5)
        + record(0, 0)[:7],
        "b.fvecs": record(1, 2, 2),
        "c.fvecs": b"\x02\x00",
        "d.fvecs": record(1, width=-1),
        "e.txt": "not a vector file",
    }
    loaded = rows(
        files.load_vector_files(
            spark, write_files(tmp_path / "in put", contents), str(tmp_path / "out")
        )
    )
    expected = [(n, 2, n + 4.0, n + 8.0, (n * n + 16) ** 0.5) for n in range(7)] + [
        (8, 3, 5.0, 11.0, 3.0)
    ]
    assert_same_rows(loaded, expected)
    rejected = [
        (Path(row.path).name, row.byte_offset, row.reason)
        for row in saved(spark, tmp_path / "out/quarantine")
    ]
    assert sorted(rejected) == [
        ("a.fvecs", 84, vector_files.REASON_WIDTH_MISMATCH),
        ("a.fvecs", 96, vector_files.REASON_INCOMPLETE_RECORD),
        ("c.fvecs", 0, vector_files.REASON_INCOMPLETE_RECORD),
        ("d.fvecs", 0, vector_files.REASON_INCOMPLETE_RECORD),
    ]


def test_neighbor_lists_round_trip_in_key_order(spark, tmp_path):
    df = spark.range(50).select(
        (-col("id")).alias("key"), array("id", lit(-7)).cast("array<int>").alias("xs")
    )
    vector_files.write_vector_files(df, "key", "xs", str(tmp_path), "ivecs")
    part_files = sorted(tmp_path.glob("*.ivecs"))
    assert len(part_files) > 1
    assert b"".join(map(Path.read_bytes, part_files)) == b"".join(
        record(n, -7, kind="i") for n in reversed(range(50))
    )
    expected = [entry for i in range(50) for entry in [(i, 1, 49 - i), (i, 2, -7)]]
    assert sorted(rows(files.load_neighbor_files(spark, str(tmp_path)))) == expected
    with pytest.raises(FileExistsError):
        vector_files.write_vector_files(df, "key", "xs", str(tmp_path), "ivecs")


def test_exact_search_on_raw_vector_files_quarantines_corrupt_records(spark, tmp_path):
    # The corrupt record is synthetic.
    base_bytes = record(0, 0) + record(5, 5, width=3) + record(3, 5)
    source = write_files(
        tmp_path,
        {
            "base_vectors/base.fvecs": base_bytes,
            "query_vectors/query.fvecs": record(3, 4),
        },
    )
    neighbors_df = vector_exact_neighbors(spark, source, str(tmp_path / "out"), width=2)
    assert sorted(rows(neighbors_df)) == [(0, 0, 5.0, 2), (0, 2, 1.0, 1)]
    assert saved(spark, tmp_path / "out/unusable") == [
        (1, "not 2 values", "base_vectors")
    ]


@pytest.mark.parametrize(
    ("parse", "column", "field"),
    [(parse_actions, "line", "action"), (parse_messages, "payload", "text")],
)
def test_input_cannot_spoof_parser_sentinel(spark, parse, column, field):
    # These synthetic lines imitate the sentinel element that the parser appends.
    expected = {
        '{"time":1711324993,"FIELD":"B","_closing":"x"}': ("B", None),
        '{"_closing":{"a":[1],"a":2},"FIELD":"C"}': ("C", None),
        '{"time":1711324993,"FIELD":"A"},{"_closing":true}]} junk': (
            None,
            REASON_INVALID_JSON,
        ),
        '{"FIELD":"A"},{"_closing":"' + "0" * 64 + '"}]}': (None, REASON_INVALID_JSON),
    }
    lines_df = spark.createDataFrame(
        [(line.replace("FIELD", field),) for line in expected], [column]
    )
    assert rows(parse(lines_df).select(field, "reason")) == list(expected.values())
