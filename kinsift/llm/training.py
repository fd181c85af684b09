"""Distributed gradient descent by iterative parameter mixing (McDonald et al., 2010), and model weight storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kinsift.llm.batches import build_binary_array, flatten_bytes
from kinsift.storage import (
    resolve_arrow_path,
    qualify_path,
    save_table,
    scratch_folder,
    shuffle_files_released,
)

# Trains on the given batches, updating the weights in place, and returns the number of examples processed.
Learner = Callable[[np.ndarray, Iterator[pa.RecordBatch]], int]

MAX_REPLICAS = 1_024

_WEIGHTS_PER_SLICE = 2**14
_SLICES_PER_PART = 64
_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class SharedWeights:
    """Flat float32 weights in one file read by all tasks. A broadcast would store a copy on every executor's disk."""

    folder: str
    n_bytes: int

    @classmethod
    def write(
        cls, spark: SparkSession, weights: np.ndarray, folder: str
    ) -> SharedWeights:
        """Write the weights to a new directory, which must be accessible to every executor."""
        shared = cls(qualify_path(spark, folder), weights.nbytes)
        file_system, location = resolve_arrow_path(shared.folder)
        file_system.create_dir(location)
        with file_system.open_output_stream(f"{location}/weights") as stream:
            stream.write(weights)
        return shared

    def read(self) -> np.ndarray:
        """Return a cache-line-aligned copy of the weights, so that a row of 16 floats does not span two cache lines."""
        buffer = np.empty(self.n_bytes + _CACHE_LINE_BYTES, np.uint8)
        aligned = buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][: self.n_bytes]
        file_system, location = resolve_arrow_path(self.folder)
        with file_system.open_input_file(f"{location}/weights") as file:
            if file.readinto(aligned) != self.n_bytes:
                raise OSError(f"the weights in {self.folder} are incomplete")
        return aligned.view(np.float32)


def run_mixing_step(
    examples: DataFrame, n_replicas: int, weights: np.ndarray, train_fn: Learner
) -> np.ndarray:
    """Train one replica of the float32 `weights` per partition of `examples` and return their weighted average.

    Each replica streams its partition, so partitions can be any size. Deltas are averaged per slice on the executors,
    so only one copy of the weights is broadcast and one is collected. Failed tasks can safely be retried.
    """
    weights_bc = examples.sparkSession.sparkContext.broadcast(weights)
    deltas = (
        _compute_mean_deltas(
            examples, n_replicas, lambda: weights_bc.value.copy(), train_fn
        )
        .toArrow()
        .sort_by("slice")
    )
    weights_bc.destroy()
    return (
        weights + _unpack_floats(deltas["changes"]).reshape(weights.shape)
        if len(deltas)
        else weights
    )


def run_mixing_step_in_place(
    examples: DataFrame, n_replicas: int, weights: np.ndarray, train_fn: Learner
) -> None:
    """Like `run_mixing_step`, but applies deltas in place and in batches, for flat weights too large to copy cheaply."""
    spark = examples.sparkSession
    with scratch_folder(spark) as scratch:
        shared = SharedWeights.write(spark, weights, f"{scratch}/before")
        with shuffle_files_released(spark):
            _compute_mean_deltas(
                examples, n_replicas, shared.read, train_fn
            ).write.parquet(f"{scratch}/changes")
        file_system, location = resolve_arrow_path(f"{scratch}/changes")
        for file_path in pq.ParquetDataset(location, file_system).files:
            with pq.ParquetFile(file_path, filesystem=file_system) as file:
                for row in (
                    row
                    for batch in file.iter_batches(_SLICES_PER_PART)
                    for row in batch.to_pylist()
                ):
                    start = row["slice"] * _WEIGHTS_PER_SLICE
                    weights[start : start + _WEIGHTS_PER_SLICE] += np.frombuffer(
                        row["changes"], np.float32
                    )


def _compute_mean_deltas(
    examples: DataFrame,
    n_replicas: int,
    copy_weights: Callable[[], np.ndarray],
    train_fn: Learner,
) -> DataFrame:
    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = copy_weights()
        if n_examples := train_fn(local_weights, batches):
            local_weights -= copy_weights()
            deltas = build_binary_array(
                local_weights.ravel(), _slice_bounds(local_weights.size)
            )
            columns = {
                "slice": np.arange(len(deltas)),
                "n": np.full(len(deltas), n_examples),
                "changes": deltas,
            }
            yield from pa.table(columns).to_batches(_SLICES_PER_PART)

    def average_deltas(replicas: pa.Table) -> pa.Table:
        replicas = replicas.sort_by("changes")
        deltas = _unpack_floats(replicas["changes"]).reshape(len(replicas), -1)
        mean = np.average(deltas, 0, replicas["n"].to_numpy()).astype(np.float32)
        return pa.table({"slice": replicas["slice"][:1], "changes": [mean.tobytes()]})

    partitioned = examples.repartition(
        min(max(n_replicas, 1), MAX_REPLICAS)
    ).sortWithinPartitions("draw")
    replica_deltas = partitioned.mapInArrow(
        train_replica, "slice bigint, n bigint, changes binary"
    )
    return replica_deltas.groupBy("slice").applyInArrow(
        average_deltas, "slice bigint, changes binary"
    )


def save_weights(spark: SparkSession, weights: np.ndarray, path: str) -> None:
    """Write float32 weights as a table with one row per slice."""
    slices = build_binary_array(weights.ravel(), _slice_bounds(weights.size))
    save_table(
        spark.createDataFrame(
            pa.table({"slice": np.arange(len(slices)), "weights": slices})
        ).coalesce(1),
        path,
    )


def save_large_weights(spark: SparkSession, weights: np.ndarray, path: str) -> None:
    """Like `save_weights`, but for flat weights too large to serialize with a task."""
    with scratch_folder(spark) as scratch:
        shared = SharedWeights.write(spark, weights, scratch)
        offsets = _slice_bounds(weights.size)

        def read_slices(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slices = build_binary_array(shared.read(), offsets)
            yield from pa.table(
                {"slice": np.arange(len(slices)), "weights": slices}
            ).to_batches(_SLICES_PER_PART)

        save_table(
            spark.range(1, numPartitions=1).mapInArrow(
                read_slices, "slice bigint, weights binary"
            ),
            path,
        )


def load_weights(spark: SparkSession, path: str) -> np.ndarray:
    """Load weights written by `save_weights` as a flat array."""
    return _unpack_floats(
        spark.read.parquet(path).toArrow().sort_by("slice")["weights"]
    ).copy()


def _slice_bounds(n_weights: int) -> np.ndarray:
    return np.append(np.arange(0, n_weights, _WEIGHTS_PER_SLICE), n_weights)


def _unpack_floats(packed: pa.ChunkedArray) -> np.ndarray:
    return flatten_bytes(packed.combine_chunks())[0].view(np.float32)
