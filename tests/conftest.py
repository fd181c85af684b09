"""Shared Spark session and data source fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from kinsift.operators import (
    neighbor_graph,
    vocabulary,
)
from kinsift.session import get_session
from tests import odd_rows, random_rows
from tests.support import JobResult, check_stored_plans, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn2g -XX:MetaspaceSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.local.dir": str(tmp_path_factory.mktemp("executors")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This zone has a large, fractional-hour UTC offset and a DST transition within the data's date range.
        "spark.sql.session.timeZone": "Australia/Adelaide",
        # Force multiple Arrow batches per task.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
        # Keep even small datasets spread across multiple partitions.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = get_session("kinsift tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    with pytest.MonkeyPatch.context() as patch:
        check_stored_plans(patch)
        yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_source(spark, tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture(scope="session")
def random_source(spark, tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("random"), **random_rows.TABLES)


@pytest.fixture(scope="module", params=["sample", "odd"])
def source(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_source")


@pytest.fixture(scope="session")
def empty_source(spark, tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def run_all(spark):
    """Return a function that runs jobs concurrently on a source and maps each job to its `JobResult` future."""

    def run_jobs(jobs, source):
        with ThreadPoolExecutor(5) as pool:
            return {job: pool.submit(JobResult.of, job, spark, source) for job in jobs}

    return run_jobs
