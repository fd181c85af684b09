"""Parquet tables that support micro-batch writes and concurrent reads.

Each batch is written to its own folder and becomes visible only once a commit marker with the batch id is present.
A replayed batch overwrites its folder, so writes are idempotent, and partially written batches are never read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from kinsift.operators.joins import broadcast_if_small
from kinsift.storage import glob_paths, materialize_counted, replace_table

_BATCH_MARKER_PREFIX = "_BATCH_"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table containing the rows of all committed batches."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit one batch."""
        replace_table(
            df.write.format("parquet"),
            self.spark,
            self._folder(batch_id),
            f"{_BATCH_MARKER_PREFIX}{batch_id}",
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an id below `before`."""
        return self._read(list(self._committed(before).values()), self.schema)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a batch that was just written."""
        return self._read([self._folder(batch_id)], self.schema)

    def next_batch_id(self) -> int:
        """Return the id that follows the last committed batch."""
        return max(self._committed(None), default=-1) + 1

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id:010d}"

    def _committed(self, before: int | None) -> dict[int, str]:
        markers = (
            marker.rsplit(f"/{_BATCH_MARKER_PREFIX}", 1)
            for marker in glob_paths(
                self.spark, f"{self.path}/*/{_BATCH_MARKER_PREFIX}*"
            )
        )
        return {
            int(batch_id): folder
            for folder, batch_id in markers
            if before is None or int(batch_id) < before
        }

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        if folders:
            return self.spark.read.schema(schema).parquet(*folders)
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
        return self.spark.range(1).select(*null_columns).limit(0)


@dataclass(frozen=True)
class CompactingTable(AppendTable):
    """An append-only table with tiered compaction, so the folder count grows logarithmically with the batch count.

    Batch ids must be consecutive. Each cycle of `fan_in` batches is compacted into one batch of a nested
    `CompactingTable` in the `merged` folder, and the original folders are reused one cycle later.
    """

    fan_in: int = 16

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, first compacting the previous cycle if this batch starts a new one."""
        cycle, offset = divmod(batch_id, self.fan_in)
        if cycle and not offset and self._merged().next_batch_id() < cycle:
            self._merged().write(
                self._between(batch_id - self.fan_in, batch_id).hint("rebalance"),
                cycle - 1,
            )
        super().write(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those preceding `before`, which must be in the latest cycle."""
        end_batch_id = max(self._committed(before), default=-1) + 1
        cycle = max(end_batch_id - 1, 0) // self.fan_in
        recent_df = self._between(cycle * self.fan_in, end_batch_id)
        return (
            recent_df.union(self._merged().read(before=cycle)) if cycle else recent_df
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/slot-{batch_id % (2 * self.fan_in)}"

    def _between(self, start_batch_id: int, end_batch_id: int) -> DataFrame:
        return self._read(
            [
                self._folder(batch_id)
                for batch_id in range(start_batch_id, end_batch_id)
            ],
            self.schema,
        )

    def _merged(self) -> CompactingTable:
        return replace(self, path=f"{self.path}/merged")


@dataclass(frozen=True)
class SnapshotTable(AppendTable):
    """A small table that each batch fully replaces. Writes rotate through three folders to keep storage bounded."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one with a batch id below `before`."""
        committed = self._committed(before)
        return self._read([committed[max(committed)]] if committed else [], self.schema)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/slot-{batch_id % 3}"


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key, where each batch writes only the changed rows.

    Batch ids must be consecutive. Every `cycle`-th batch writes a full snapshot, so reads never go back further than
    the latest snapshot, and folders are reused after two cycles.
    """

    keys: Sequence[str]
    cycle: int = 16

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changed rows by key."""
        df = df.withColumn("_batch", lit(batch_id).cast("bigint"))
        if batch_id and batch_id % self.cycle == 0:
            df = self._latest(df.unionByName(self._history(batch_id)))
        super().write(df, batch_id)

    def merge(
        self, updates: DataFrame, batch_id: int, agg_exprs: Sequence[Column]
    ) -> None:
        """Aggregate `updates` with the existing rows for the same keys using `agg_exprs`, and upsert the result."""
        changes = updates.groupBy(*self.keys).agg(*agg_exprs)
        if self._committed(batch_id):
            changes, n_changes = materialize_counted(changes)
            changed_keys = broadcast_if_small(
                changes.select(struct(*self.keys).alias("_changed")), n_changes
            )
            history = self._history(batch_id).join(
                changed_keys, struct(*self.keys) == col("_changed"), "left_semi"
            )
            changes = (
                changes.unionByName(self._latest(history).drop("_batch"))
                .groupBy(*self.keys)
                .agg(*agg_exprs)
            )
        self.write(changes, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key, optionally considering only batches with an id below `before`."""
        return self._latest(self._history(before)).drop("_batch")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/slot-{batch_id % (2 * self.cycle)}"

    def _history(self, before: int | None) -> DataFrame:
        committed = self._committed(before)
        last_snapshot_id = max(committed, default=0) // self.cycle * self.cycle
        folders = [
            folder
            for batch_id, folder in committed.items()
            if batch_id >= last_snapshot_id
        ]
        return self._read(folders, f"{self.schema}, _batch bigint")

    def _latest(self, history: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, "_batch").alias(name)
            for name in history.columns
            if name not in self.keys
        ]
        return history.groupBy(*self.keys).agg(*latest_values).select(*history.columns)
