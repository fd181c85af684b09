"""Test that results stay correct when tasks fail midway or executor-local files are lost."""

import struct
import threading
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, desc

from kinsift.operators.ranking import number_rows
from kinsift.sources import vector_files
from kinsift.sources.sinks import CallbackSink, FolderSink, write_to_sink
from kinsift.storage import materialize_counted
from tests.support import rows


def fail_first_task_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting all of its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    return df.mapInArrow(yield_then_fail, df.schema)


def delete_shuffle_files(spark):
    for file in Path(spark.conf.get("spark.local.dir")).rglob("shuffle_*"):
        file.unlink(missing_ok=True)


def test_task_retry_does_not_double_count_rows(spark):
    materialized_df, n_rows = materialize_counted(
        fail_first_task_attempt(spark.range(100))
    )
    assert n_rows == materialized_df.count() == 100


def test_folder_sink_writes_rows_exactly_once_on_task_retry(spark, tmp_path):
    totals_df = write_to_sink(
        fail_first_task_attempt(spark.range(100)),
        FolderSink(str(tmp_path)),
        [count("*"), F.sum("id")],
    )
    assert rows(totals_df) == [(100, 4950)]


def test_callback_sink_receives_same_rows_on_task_retry(spark, tmp_path):
    folder = str(tmp_path)

    def write_partition(partition_rows):
        task_context = TaskContext.get()
        Path(
            folder, f"{task_context.partitionId()}.{task_context.attemptNumber()}"
        ).write_text(str([row.id for row in partition_rows]))
        if task_context.attemptNumber() == 0:
            raise OSError("made-up failure")

    assert rows(
        write_to_sink(
            spark.range(100).repartition(3), CallbackSink(write_partition), [count("*")]
        )
    ) == [(100,)]
    assert all(
        (tmp_path / f"{partition_id}.0").read_text()
        == (tmp_path / f"{partition_id}.1").read_text()
        for partition_id in range(3)
    )


def test_partially_written_vector_files_are_never_read(spark, tmp_path, monkeypatch):
    original_flatten = vector_files.flatten

    def flatten_or_fail(lists):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")
        return original_flatten(lists)

    monkeypatch.setattr(vector_files, "flatten", flatten_or_fail)
    vector_files.write_vector_files(
        spark.range(40).withColumn("vec", array("id")), "id", "vec", str(tmp_path)
    )
    written_bytes = b"".join(map(Path.read_bytes, sorted(tmp_path.glob("*.fvecs"))))
    assert written_bytes == b"".join(struct.pack("<if", 1, i) for i in range(40))
    assert vector_files.read_vector_files(spark, str(tmp_path)).count() == 40


def test_ranks_survive_shuffle_file_loss(spark):
    ranked_df = number_rows(
        spark.range(1000).selectExpr("id", "id % 2 AS key"), [desc("id")], ["key"]
    )
    delete_shuffle_files(spark)
    assert sorted(rows(ranked_df.select("id", "rank"))) == [
        (i, 500 - i // 2) for i in range(1000)
    ]


def test_rows_are_recounted_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr("kinsift.storage._OBSERVATION_SECONDS", 0.1)
    monkeypatch.setattr(
        Observation, "get", property(lambda observation: threading.Event().wait())
    )
    assert materialize_counted(spark.range(7))[1] == 7
