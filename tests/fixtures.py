"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from functools import cache

import pytest

from cohortmill.operators.joins import BROADCAST_ROWS_SETTING
from cohortmill.runtime import build_session, overridden
from tests.building import write_tables
from tests.crosscheck import Crosscheck
from tests.odd_tables import generate_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")

# Hundreds of plans each run once on small inputs, so favour fast JIT compilation over optimised code.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(shared_dir):
    session = build_session(
        {
            "spark.master": os.environ.get("TEST_SPARK_MASTER", "local[*]"),
            "spark.checkpoint.dir": str(shared_dir),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def crosscheck_of():
    return cache(Crosscheck)


@pytest.fixture(scope="session")
def crosscheck(crosscheck_of, data_dir):
    return crosscheck_of(data_dir)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def odd_crosscheck(crosscheck_of, odd_dir):
    return crosscheck_of(odd_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["data_dir", "odd_dir"])
def any_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def any_crosscheck(crosscheck_of, any_dir):
    return crosscheck_of(any_dir)


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing so small inputs exercise the large-data code paths."""
    overrides = {
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, overrides):
        yield


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed or written during a test."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_plan(df)))
    )
    return plans
