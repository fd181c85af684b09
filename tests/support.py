"""Test helpers for writing source tables, running SQL and comparing rows."""

import datetime
import re
from collections import Counter
from dataclasses import dataclass
from itertools import batched, starmap
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, Row
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from kinsift.sources.catalog import SCHEMAS

BAG_SCHEMA = "id bigint, bag struct<elements: array<int>, counts: array<int>, weights: array<double>>"


def write_rows(path, table_name, records):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in records], schema),
        path,
    )


def write_source(folder, **tables):
    """Write the given tables to a source folder and return its path. All other tables are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def run_duckdb_query(source, query):
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(query))


def sql(source, query):
    return rows(run_duckdb_query(source, query))


def arrow_to_tuples(table):
    """Iterate over the rows of an Arrow table as tuples, with timestamps as naive UTC datetimes."""
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    )
    return zip(*(column.to_pylist() for column in columns))


def rows(table):
    """Collect a DataFrame or Arrow table into a list of Rows."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(starmap(Row(*table.column_names), arrow_to_tuples(table)))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""

    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual, expected = Counter(map(tuple, actual)), Counter(map(tuple, expected))
    extra, missing = (
        sorted(diff.elements(), key=non_float_key)
        for diff in (actual - expected, expected - actual)
    )
    assert len(extra) == len(missing), f"extra: {extra[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert list(actual_row) == [
            pytest.approx(x, rel=1e-9, abs=1e-9) if isinstance(x, float) else x
            for x in expected_row
        ]


@dataclass
class JobResult:
    """A job's output and the executed plan of its final query."""

    table: pa.Table
    plan: str

    @classmethod
    def of(cls, job, spark, source):
        result_df = job(spark, source)
        return cls(result_df.toArrow(), get_executed_plan(result_df))

    @property
    def rows(self):
        return rows(self.table)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(plan):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan


def check_stored_plans(monkeypatch):
    """Patch checkpoints and writes to check their plans, since these do not appear in a job's final plan."""

    def with_plan_check(method):
        def wrapper(self, *args, **kwargs):
            assert_scalable_plan(
                get_executed_plan(
                    self._df if isinstance(self, DataFrameWriter) else self
                )
            )
            return method(self, *args, **kwargs)

        return wrapper

    for cls, method_name in (
        (DataFrame, "checkpoint"),
        (DataFrameWriter, "save"),
        (DataFrameWriter, "parquet"),
    ):
        monkeypatch.setattr(
            cls, method_name, with_plan_check(getattr(cls, method_name))
        )


def group_rows(records, *keys):
    """Group rows into a dict keyed by one column's value, or by a tuple of values for several columns."""
    groups = {}
    for row in records:
        groups.setdefault(
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys), []
        ).append(row)
    return groups


def utc(*parts):
    return datetime.datetime(*parts, tzinfo=datetime.UTC)


def create_bags_df(spark, bags, weights=None):
    """Create a DataFrame of bags from `{id: elements}`, where elements may repeat."""
    records = []
    for bag_id, elements in bags.items():
        counts = dict(sorted(Counter(elements).items()))
        bag_weights = [
            float(weights[element]) if weights else 1.0 for element in counts
        ]
        records.append((bag_id, (list(counts), list(counts.values()), bag_weights)))
    return spark.createDataFrame(records, BAG_SCHEMA)


def reference_similarity(measure, a, b, weights=None):
    """Compute a similarity measure directly from its definition. Return None if the denominator is zero."""
    a, b = (Counter(set(bag) if measure == "jaccard" else bag) for bag in (a, b))
    use_weights = weights and measure in ("cosine", "weighted_minmax")
    pairs = [
        (a[e] * w, b[e] * w)
        for e in sorted(a | b)
        for w in [weights[e] if use_weights else 1]
    ]
    if measure == "cosine":
        numerator = sum(x * y for x, y in pairs)
        denominator = (
            sum(x * x for x, _ in pairs) * sum(y * y for _, y in pairs)
        ) ** 0.5
    else:
        numerator = sum(map(min, pairs))
        denominator = sum(map(max, pairs))
    return numerator / denominator if denominator else None
