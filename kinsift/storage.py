"""Table, checkpoint and temporary storage utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import contextlib
import dataclasses
import logging
import tempfile
import threading
import time
import typing
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count, lit

from kinsift.session import is_local

log = logging.getLogger(__name__)

Params = typing.TypeVar("Params")

_SQL_TYPES = {int: "bigint", float: "double", str: "string", bool: "boolean"}
_SIZE_SAMPLE_FILES = 16
_OBSERVATION_SECONDS = 30
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TABLE_FILE_PREFIXES = ("part-", ".part-", "_", "._", ".spark-staging-")
# Readers ignore paths that start with an underscore.
_BACKUP_PREFIX = "_replaced-"

# Paths created by this run and therefore safe to delete: whole folders, and file names keyed by folder.
_owned_folders: set[str] = set()
_own_files: dict[str, set[str]] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder all executors can reach, named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="kinsift-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's output folder: `output` if given, otherwise a unique path under the shared folder."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_folder(spark).rstrip('/')}/kinsift-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that later steps can reuse it even after executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize as Parquet, which has more overhead than `materialize` but reads many narrow rows much faster.

    Use this for iterative joins. A checkpoint retains its plan's size estimate, which every join multiplies, so after
    a few dozen iterations the planner would be computing estimates with millions of digits.
    """
    path = resolve_output_folder(rows.sparkSession, path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass. Metrics are 0 for empty input."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *metric_exprs))
    metric_values = (
        _await_metrics(observation)
        or materialized_df.agg(*metric_exprs).first().asDict()
    )
    return materialized_df, {name: metric_values[name] or 0 for name in metrics}


def _await_metrics(observation: Observation) -> dict[str, int]:
    """Return the observed metrics, or an empty dict on timeout, since Spark's listener bus drops events when full."""
    metrics = {}
    reader_thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    reader_thread.start()
    reader_thread.join(_OBSERVATION_SECONDS)
    return metrics


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return materialized_df, metrics["n_rows"]


@contextlib.contextmanager
def shuffle_files_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files eagerly for DataFrames materialized in this block, rather than on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def replace_table(
    writer: DataFrameWriter, spark: SparkSession, path: str, marker: str = "_SUCCESS"
) -> None:
    """Overwrite a table, then write the empty commit marker file `marker` to mark it as complete.

    Existing files are deleted only if this run wrote all of them. Otherwise they are preserved by `move_to_backup`.
    Raises `FileExistsError` if the path contains anything other than table files.
    """
    folder = qualify_path(spark, path)
    file_system = _resolve_hadoop_path(spark, path)[0]
    # Markers sort before data files and are removed first, so an interrupted overwrite leaves the table uncommitted.
    existing_files = sorted(_list_folder(spark, folder))
    if existing_files and not (
        is_folder(spark, folder)
        and all(name.startswith(_TABLE_FILE_PREFIXES) for name in existing_files)
    ):
        raise FileExistsError(
            f"{path} holds files that are not part of a table, so it is not replaced"
        )
    if _own_files.pop(folder, set()).issuperset(existing_files):
        for name in existing_files:
            if not file_system.delete(
                _resolve_hadoop_path(spark, f"{folder}/{name}")[1], False
            ):
                raise OSError(f"{folder}/{name} could not be removed")
    else:
        move_to_backup(spark, folder, existing_files)
    writer.mode("append").save(path)
    written_files = set(_list_folder(spark, folder))
    if marker not in written_files:
        touch(spark, f"{folder}/{marker}")
    _own_files[folder] = written_files | {marker}


def move_to_backup(spark: SparkSession, folder: str, names: Sequence[str]) -> None:
    """Move the named entries of a folder into a new `_replaced-*` backup subfolder."""
    backup_folder = f"{folder}/{_BACKUP_PREFIX}{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, backup_folder)
    file_system.mkdirs(hadoop_path)
    for name in names:
        if not file_system.rename(
            _resolve_hadoop_path(spark, f"{folder}/{name}")[1],
            _resolve_hadoop_path(spark, f"{backup_folder}/{name}")[1],
        ):
            raise OSError(f"{folder}/{name} could not be set aside")
    log.warning("what an earlier run wrote is kept in %s", backup_folder)


def _list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder, excluding backups. Return an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    names = (statuses[i].getPath().getName() for i in range(len(statuses)))
    return [name for name in names if not name.startswith(_BACKUP_PREFIX)]


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet to `path`, replacing any existing version, and return the saved table."""
    replace_table(rows.write.format("parquet"), rows.sparkSession, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def require_empty_path(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` is a file or a non-empty folder, to avoid overwriting existing output."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) and len(file_system.listStatus(hadoop_path)):
        raise FileExistsError(f"{path} is already in use")


def save_params(spark: SparkSession, params: object, path: str) -> None:
    """Write a dataclass with primitive fields as a single-row table."""
    columns = [
        lit(getattr(params, name)).cast(sql_type).alias(name)
        for name, sql_type in _param_types(type(params)).items()
    ]
    save_table(spark.range(1, numPartitions=1).select(*columns), path)


def load_params(spark: SparkSession, params_cls: type[Params], path: str) -> Params:
    """Load a dataclass written by `save_params`."""
    schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in _param_types(params_cls).items()
    )
    return params_cls(**spark.read.schema(schema).parquet(path).first().asDict())


def save_or_validate_params(spark: SparkSession, params: object, path: str) -> None:
    """Save the parameters that persisted state depends on, or raise `ValueError` if they differ from the saved ones."""
    if not is_complete(spark, path):
        save_params(spark, params, path)
    elif (saved_params := load_params(spark, type(params), path)) != params:
        raise ValueError(
            f"the state beside {path} was begun with {saved_params}, not {params}"
        )


def _param_types(params_cls: type) -> dict[str, str]:
    hints = typing.get_type_hints(params_cls)
    return {
        field.name: _SQL_TYPES[hints[field.name]]
        for field in dataclasses.fields(params_cls)
    }


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at `path` has a `_SUCCESS` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def estimate_stored_size(rows: DataFrame) -> tuple[int, int]:
    """Return the number of input files and their total size in bytes, extrapolated from the first few files."""
    files = rows._jdf.inputFiles()
    sampled_paths = [
        _resolve_hadoop_path(rows.sparkSession, unquote(files[i]))
        for i in range(min(len(files), _SIZE_SAMPLE_FILES))
    ]
    sizes = [
        file_system.getFileStatus(hadoop_path).getLen()
        for file_system, hadoop_path in sampled_paths
    ]
    return len(files), sum(sizes) * len(files) // max(len(sizes), 1)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path that includes the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def create_owned_folder(spark: SparkSession, path: str) -> str:
    """Create a new folder that this run is allowed to delete, and return its fully qualified path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} is already there")
    file_system.mkdirs(hadoop_path)
    _owned_folders.add(folder := qualify_path(spark, path))
    return folder


def remove_owned_folder(spark: SparkSession, folder: str) -> bool:
    """Delete a folder only if `create_owned_folder` created it in this run, and return whether it was deleted."""
    if folder not in _owned_folders:
        return False
    _owned_folders.remove(folder)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.delete(hadoop_path, True)


@contextlib.contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder under the shared folder and delete it on exit."""
    folder = create_owned_folder(spark, resolve_output_folder(spark, None))
    try:
        yield folder
    finally:
        remove_owned_folder(spark, folder)


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a path from `qualify_path` into an Arrow file system and path that executor tasks can use."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
