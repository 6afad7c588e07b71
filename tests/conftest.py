import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import builders
from tillbook.session import build_session
from tillbook.storage import SHARED_FOLDER_CONFIG_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a SparkSession in a time zone with daylight saving time. Results must not depend on the time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Reduce codegen and memory page zeroing overhead, which dominates the suite's thousands of tiny jobs.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "2m",
    }
    session = build_session("tillbook tests", settings)
    if not session.conf.get(SHARED_FOLDER_CONFIG_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@contextmanager
def changed_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


# Disable automatic broadcast joins and AQE partition coalescing so small tables get the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with changed_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def compared_feed_rows(spark, monkeypatch) -> list[int]:
    """Record the input row count of each `distinct` call on full-width feed rows."""
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_distinct = dataframe_cls.distinct

    def distinct_spy(df):
        if "email" in df.columns:
            row_counts.append(df.count())
        return original_distinct(df)

    monkeypatch.setattr(dataframe_cls, "distinct", distinct_spy)
    return row_counts


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return builders.write_edge_case_landing(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return builders.write_landing_folder(tmp_path_factory.mktemp("empty"))
