"""Batch jobs. Each takes a SparkSession and a source folder and returns its result as a DataFrame.

Jobs that write their own tables accept an `output` folder, which defaults to a new folder under
`spark.checkpoint.dir`. The `*_sql` modules hold DuckDB SQL reference queries that the tests use to validate the exact
(non-approximate) jobs.
"""
