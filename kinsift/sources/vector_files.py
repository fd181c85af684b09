"""Read and write binary `.fvecs` and `.ivecs` files.

Each record is a little-endian 32-bit integer width, followed by that many 32-bit floats or integers. The first
record sets the width for its file, so any range of records can be read independently and large files can be split
across tasks.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    size,
    when,
)

from kinsift.functions.arrays import flatten, to_list_array
from kinsift.operators.ranking import add_running_total
from kinsift.session import task_count
from kinsift.storage import (
    resolve_arrow_path,
    glob_paths,
    qualify_path,
    materialize,
    materialize_with_metrics,
)

# Maps each file suffix to the NumPy dtype and Spark SQL type of its values.
VALUE_TYPES = {"fvecs": ("<f4", "float"), "ivecs": ("<i4", "int")}

REASON_INCOMPLETE_RECORD = "incomplete record"
REASON_WIDTH_MISMATCH = "record of another width"

# Target size of each byte-range read.
RANGE_BYTES = 8 * 1024 * 1024
_RANGES_PER_TASK = 16
_WORD_BYTES = 4


def write_vector_files(
    df: DataFrame, sort_key: str, values: str, folder: str, suffix: str = "fvecs"
) -> DataFrame:
    """Write the array column `values`, sorted by the unique column `sort_key`. File names preserve the sort order.

    The folder must not already contain files with this suffix. Returns `path` and `n_records` for each file written.
    """
    spark = df.sparkSession
    folder, (numpy_type, _) = qualify_path(spark, folder), VALUE_TYPES[suffix]
    if glob_paths(spark, f"{folder}/*.{suffix}"):
        raise FileExistsError(f"{folder} already holds .{suffix} files")
    file_system, location = resolve_arrow_path(folder)
    file_system.create_dir(location)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():08d}.{suffix}"
        n_records = 0
        # Write to a hidden temp file and rename it when complete, so readers never see a failed task's partial output.
        temp_path = posixpath.join(location, f".draft-{uuid.uuid4().hex}")
        with file_system.open_output_stream(temp_path) as stream:
            for batch in batches:
                flat_values, offsets = flatten(batch[values])
                stream.write(
                    np.insert(
                        flat_values.astype(numpy_type).view("<i4"),
                        offsets[:-1],
                        np.diff(offsets),
                    )
                )
                n_records += len(batch)
        file_system.move(temp_path, posixpath.join(location, file_name))
        yield pa.record_batch(
            {"path": [f"{folder}/{file_name}"], "n_records": [n_records]}
        )

    sorted_df = (
        df.select(sort_key, values)
        .repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key)
    )
    return materialize(
        sorted_df.mapInArrow(write_partition, "path string, n_records bigint")
    )


def read_vector_files(
    spark: SparkSession, folder: str, suffix: str = "fvecs"
) -> DataFrame:
    """Return one row per record with `record_no`, `width`, `values`, `path`, `byte_offset` and `reason`.

    Records are numbered from 0 across files in name order. Records whose width differs from their file's, and
    truncated records at the end of a file, have null `values` and a rejection `reason`. Truncated records also have a
    null `record_no`.
    """
    numpy_type, sql_type = VALUE_TYPES[suffix]
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*.{suffix}")
        .load(folder)
    )
    files, metrics = materialize_with_metrics(
        listing.select("path", "length").mapInArrow(
            _add_widths, "path string, length bigint, width int"
        ),
        n_bytes=F.sum("length"),
    )
    record_bytes = (col("width").cast("bigint") + 1) * _WORD_BYTES
    files = files.withColumn(
        "record_bytes",
        when(col("width") >= 0, record_bytes).otherwise(col("length") + 1),
    )
    files = files.withColumn("n_records", expr("length DIV record_bytes"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record_range in batch.to_pylist():
                yield _read_range(numpy_type, **record_range)

    n_tasks = task_count(spark, metrics["n_bytes"], RANGE_BYTES * _RANGES_PER_TASK)
    ranges = _split_into_record_ranges(files).repartition(n_tasks, "first_no")
    schema = f"record_no bigint, width int, values array<{sql_type}>, path string, byte_offset bigint"
    width_mismatch = col("width") != size("values")
    records = ranges.mapInArrow(read_partition, schema).withColumns(
        {
            "values": when(~width_mismatch, col("values")),
            "reason": when(width_mismatch, REASON_WIDTH_MISMATCH),
        }
    )
    complete_bytes = col("n_records") * col("record_bytes")
    truncated_records = files.filter(complete_bytes < col("length")).select(
        "path",
        complete_bytes.alias("byte_offset"),
        lit(REASON_INCOMPLETE_RECORD).alias("reason"),
    )
    return records.unionByName(truncated_records, allowMissingColumns=True)


def _split_into_record_ranges(files: DataFrame) -> DataFrame:
    """Split each file into record-aligned ranges of about `RANGE_BYTES`."""
    with_totals = add_running_total(
        files.filter(col("n_records") > 0), ["path"], "n_records", "records_so_far"
    )
    records_per_range = ceil(RANGE_BYTES / col("record_bytes"))
    record_offset = col("skipped")
    return with_totals.withColumn(
        "skipped", explode(sequence(lit(0), col("n_records") - 1, records_per_range))
    ).select(
        "path",
        "width",
        (record_offset * col("record_bytes")).alias("byte_offset"),
        least(records_per_range, col("n_records") - record_offset).alias("n_records"),
        (col("records_so_far") - col("n_records") + record_offset).alias("first_no"),
    )


def _read_bytes(path: str, offset: int, length: int) -> bytes:
    file_system, location = resolve_arrow_path(path)
    with file_system.open_input_file(location) as file:
        return file.read_at(length, offset)


def _add_widths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = [
            _read_bytes(path, 0, _WORD_BYTES) for path in batch["path"].to_pylist()
        ]
        widths = [int.from_bytes(header, "little", signed=True) for header in headers]
        yield batch.append_column("width", pa.array(widths, pa.int32()))


def _read_range(
    numpy_type: str,
    path: str,
    width: int,
    byte_offset: int,
    n_records: int,
    first_no: int,
) -> pa.RecordBatch:
    record_bytes = (width + 1) * _WORD_BYTES
    words = np.frombuffer(
        _read_bytes(path, byte_offset, n_records * record_bytes), "<i4"
    ).reshape(n_records, -1)
    indices = np.arange(n_records)
    return pa.record_batch(
        {
            "record_no": first_no + indices,
            "width": words[:, 0],
            "values": to_list_array(words[:, 1:].view(numpy_type)),
            "path": pa.repeat(path, n_records),
            "byte_offset": byte_offset + indices * record_bytes,
        }
    )
