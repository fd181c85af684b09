"""Utilities for running a tokenizer or model in Spark's Python workers."""

from __future__ import annotations

import contextlib
import gc
import threading
from collections.abc import Callable
from typing import Generic, Iterator, TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from kinsift.llm.batches import iter_chunks

Built = TypeVar("Built")

_IDLE_SECONDS = 2
_CHUNK_BYTES = 2**19
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


class WorkerObject(Generic[Built]):
    """An object built lazily on each worker from broadcast arguments, which must be plain values of bounded size.

    Each worker reuses the instance and its caches across tasks, and releases it after an idle timeout.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: object
    ) -> None:
        self._build = factory
        self._shipped = spark.sparkContext.broadcast({"arguments": arguments})

    @contextlib.contextmanager
    def held(self) -> Iterator[Built]:
        """Acquire the worker's instance for the duration of a task, building it if none is cached."""
        holder = self._shipped.value
        if "release" in holder:
            holder["release"].cancel()
        if (instance := holder.pop("idle", None)) is None:
            instance = self._build(*holder["arguments"])
        yield instance
        holder["idle"] = instance
        holder["release"] = release_timer = threading.Timer(
            _IDLE_SECONDS, _release_idle_object, (holder,)
        )
        release_timer.daemon = True
        release_timer.start()

    def map(
        self,
        column: Column | str,
        kernel: Callable[[Built, pa.Array], pa.Array],
        result_type: str,
    ) -> Column:
        """Return a column computed by an Arrow UDF that calls `kernel` with the instance and each chunk of `column`.

        Sets the session's Arrow batch size limit to a few chunks unless it is already configured. Larger batches would
        only grow the JVM and Python buffers, which the executor retains after the job finishes.
        """
        if (conf := SparkSession.active().conf).get(_BATCH_SETTING, None) is None:
            conf.set(_BATCH_SETTING, _BATCH_BYTES)

        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with self.held() as instance:
                yield from (
                    kernel(instance, values)
                    for values in iter_chunks(batches, _CHUNK_BYTES)
                )

        # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter and projection using it.
        return arrow_udf(apply, result_type).asNondeterministic()(column)


def _release_idle_object(holder: dict) -> None:
    if holder.pop("idle", None) is not None:
        gc.collect()
        pa.default_memory_pool().release_unused()
