"""Test the storage location and cleanup of intermediate results."""

from types import SimpleNamespace

import pytest

from tillbook import storage
from tillbook.session import run_concurrently
from tillbook.sinks.files import write_csv, write_parquet
from tillbook.sinks.tables import BatchTable


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cluster_requires_checkpoint_dir():
    assert (
        storage.get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_fake_session("yarn", {}))


def test_context_manager_deletes_only_results_materialized_inside_it(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.short_lived_stages():
        inner_df = storage.materialize(outer_df.filter("id > 0"))
        assert inner_df.count() == 2
    assert not any(storage.exists(spark, file) for file in inner_df.inputFiles())
    assert outer_df.count() == 3


def test_output_path_is_not_treated_as_glob(spark, tmp_path):
    root = str(tmp_path / "run 1%20 [a]*{b}")
    df = spark.range(3)
    table = BatchTable(spark, storage.join_path(root, "table"), df.schema.toNullable())
    table.append(0, df)
    assert (
        table.read().count()
        == write_parquet(df, root, "p").count()
        == write_csv(df, root, "c").count()
        == 3
    )


def test_run_concurrently_raises_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "bad": lambda: 1 / 0,
                "slow": lambda: completed.append(spark.range(5).count()),
            },
        )
    assert completed == [5]
