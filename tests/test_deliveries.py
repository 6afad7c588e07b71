"""Incremental and streaming results are unaffected by how deliveries are batched, ordered, replayed or interrupted."""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    RAW_SCHEMA,
    make_arrival,
    append_landing_file,
    make_dataframe,
    write_landing_folder,
    make_product_rows,
    sale,
    make_sales_sheets,
    uploads,
    xlsx,
)
from tests.comparing import assert_tables_equal, run_sql
from tests.test_batch import read_datasets
from tillbook import schemas
from tillbook.operators import pricing
from tillbook.plans import batch, deliveries, sales, sql
from tillbook.plans.uploads import ingest_workbook_transactions
from tillbook.sinks import tables
from tillbook.sinks.tables import BatchTable, KeyedTable
from tillbook.streaming import digests
from tillbook.streaming.catalog import ProductCatalog
from tillbook.streaming.intake import WorkbookIngestor
from tillbook.streaming.ledger import SalesLedger

NOON_TIMESTAMP = datetime(2025, 1, 5, 12)


def interrupt_next_write(monkeypatch, table_name: str) -> None:
    """Make the next write to a table fail, leaving its data files in place without a _SUCCESS marker."""
    original_append = BatchTable.append

    def failing_append(table, batch_id, df):
        original_append(table, batch_id, df)
        if table_name in Path(table.path).parts:
            monkeypatch.undo()
            [success_marker] = Path(table.path).rglob(f"batch={batch_id}/*/_SUCCESS")
            success_marker.unlink()
            raise OSError("stopped for the test")

    monkeypatch.setattr(BatchTable, "append", failing_append)


@pytest.mark.parametrize(
    ("stream", "last_table"),
    [
        (deliveries.stream_sales_fact, "sales_ledger"),
        (deliveries.stream_category_revenue, "category_revenue"),
        (deliveries.stream_customer_metrics, "customer_metrics"),
        (deliveries.stream_quality_monitor, "hourly_defects"),
        (deliveries.stream_payment_recovery, "failed_payments"),
    ],
)
def test_stream_recovers_from_failed_write(
    spark, awkward_tables, tmp_path, monkeypatch, stream, last_table
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    shutil.copytree(
        awkward_tables,
        input_dir,
        ignore=shutil.ignore_patterns("feed_arrivals.parquet"),
    )
    arrivals = pq.read_table(Path(awkward_tables, "feed_arrivals.parquet")).to_pylist()
    random.Random(1).shuffle(arrivals)

    stream(
        spark,
        append_landing_file(input_dir, "feed_arrivals", arrivals[:100]),
        output_dir,
    )
    interrupt_next_write(monkeypatch, last_table)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        stream(
            spark,
            append_landing_file(input_dir, "feed_arrivals", arrivals[100:200]),
            output_dir,
        )
    result_df = stream(
        spark,
        append_landing_file(input_dir, "feed_arrivals", arrivals[200:]),
        output_dir,
        max_files=1,
    )
    assert_tables_equal(
        result_df.toArrow(), run_sql(sql.statement(stream.__name__), awkward_tables)
    )


def test_workbook_ingestion_recovers_from_failed_write(spark, tmp_path, monkeypatch):
    valid_workbook = xlsx(
        make_sales_sheets(
            [
                sale(quantity=5),
                sale(quantity=-2, payment_status="failed"),
                sale(quantity=None),
            ]
        )
    )
    corrupt_workbook = xlsx(
        make_sales_sheets([sale()]) | {"retail_data2": "<worksheet><sheetData>"}
    )
    input_dir = append_landing_file(
        tmp_path / "in", "workbooks", uploads(valid_workbook, corrupt_workbook)
    )
    output_dir = str(tmp_path / "out")
    interrupt_next_write(monkeypatch, "workbook_verdicts")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        deliveries.stream_workbook_intake(spark, input_dir, output_dir)
    append_landing_file(
        tmp_path / "in", "workbooks", uploads(valid_workbook, first_id=3)
    )
    result_df = deliveries.stream_workbook_intake(spark, input_dir, output_dir)
    assert sorted(result_df.collect()) == [
        (1, "ok", 3, 2, 3),
        (2, "unreadable", 0, 0, 0),
        (3, "ok", 3, 2, 3),
    ]
    ingested_df = WorkbookIngestor(spark, output_dir).rows.read()
    assert_tables_equal(
        ingested_df.toArrow(), ingest_workbook_transactions(spark, input_dir).toArrow()
    )


def test_payment_retry_window_is_exactly_one_day_in_any_processing_order(
    spark, tmp_path
):
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    retry_delays = {
        1: [day],
        2: [day + microsecond],
        3: [-microsecond],
        4: [day, timedelta()],
        None: [microsecond],
    }
    retries = [
        [
            make_arrival(9, NOON_TIMESTAMP + delay, transaction_id=key)
            for delay in retry_delays[key]
        ]
        for key in retry_delays
    ]
    failures = [
        make_arrival(n, NOON_TIMESTAMP, transaction_id=key, payment_status="failed")
        for n, key in enumerate(retry_delays)
    ]
    for delivery in ([first for first, *_ in retries], failures, [], retries[3][1:]):
        append_landing_file(tmp_path, "feed_arrivals", delivery)
    outcomes = sorted(
        deliveries.stream_payment_recovery(spark, str(tmp_path), max_files=1).collect()
    )
    assert [row.recovered_at for row in outcomes] == [
        NOON_TIMESTAMP + day,
        None,
        None,
        NOON_TIMESTAMP,
        None,
    ]


def test_merge_is_idempotent_after_failure_or_rerun(spark, tmp_path, monkeypatch):
    incremental_sales = [
        sale(1),
        sale(1, category="electronics"),
        sale(2, None),
        sale(2, None),
        sale(3, None),
    ]
    arrivals = [
        row | {"arrival_id": n, "received_at": NOON_TIMESTAMP + timedelta(days=n)}
        for n, row in enumerate(incremental_sales)
    ]
    input_dir = write_landing_folder(
        tmp_path / "in", [sale(1), sale(3, None)], feed_arrivals=arrivals
    )
    output_dir = tmp_path / "out"
    interrupt_next_write(monkeypatch, "sales_ledger")
    with pytest.raises(OSError, match="stopped for the test"):
        deliveries.merge_arrivals_into_fact(spark, input_dir, str(output_dir))
    for num_batches in (3, 1):
        fact_df = deliveries.merge_arrivals_into_fact(
            spark, input_dir, str(output_dir), num_batches
        )
        assert sorted(row.transaction_id for row in fact_df.collect()) == [1, 1, 2, 3]
    assert sales.revenue_by_city(spark, str(output_dir)).collect() == [
        ("Northby", 400.0, 1)
    ]
    assert not {"email", "phone"} & {
        name
        for file in output_dir.rglob("*.parquet")
        for name in pq.read_schema(file).names
    }


def test_late_row_restates_its_month_and_next_month_growth(spark, tmp_path):
    late_arrivals = [
        make_arrival(1, NOON_TIMESTAMP, on="01-20-2024"),
        make_arrival(2, NOON_TIMESTAMP, on="02-05-2024"),
        make_arrival(3, NOON_TIMESTAMP, on="01-05-2025"),
    ]
    input_dir = write_landing_folder(
        tmp_path / "in",
        [sale(on="01-05-2024"), sale(on="02-05-2024")],
        feed_arrivals=late_arrivals,
    )
    assert sorted(
        deliveries.refresh_monthly_growth(
            spark, input_dir, str(tmp_path / "out")
        ).collect()
    ) == [
        (2024, 1, 100.0, 200.0, None, None, "restated"),
        (2024, 2, 100.0, 100.0, 200.0, -50.0, "same"),
        (2025, 1, None, 100.0, 100.0, 0.0, "new"),
    ]
    rerun_rows = sorted(
        deliveries.refresh_monthly_growth(
            spark, input_dir, str(tmp_path / "out")
        ).collect()
    )
    assert [(row.revenue, row.change) for row in rerun_rows] == [
        (200.0, "same"),
        (100.0, "same"),
        (100.0, "same"),
    ]


def test_stale_update_does_not_overwrite_newer_record(spark, tmp_path):
    catalog = ProductCatalog(spark, str(tmp_path))
    catalog.load_sheet(
        make_dataframe(
            spark,
            make_product_rows((1, 5.0), (2, 6.0), (2, 7.0)),
            schemas.PRODUCT_SHEET,
        )
    )
    newer_updates = [
        (8, NOON_TIMESTAMP, 1, None, None, None),
        (9, NOON_TIMESTAMP, 3, "new", None, 3.0),
    ]
    older_updates = [
        (7, NOON_TIMESTAMP, 1, "tied", None, 1.0),
        (10, NOON_TIMESTAMP - timedelta(days=1), 1, "stale", None, 2.0),
    ]
    for updates in (newer_updates, older_updates, newer_updates):
        catalog.apply(make_dataframe(spark, updates, schemas.PRODUCT_UPDATES))
        assert sorted(catalog.read().collect()) == [
            (1, None, None, None, NOON_TIMESTAMP, "updated"),
            (2, None, None, 7.0, None, "kept"),
            (3, "new", None, 3.0, NOON_TIMESTAMP, "inserted"),
        ]


def test_keyed_table_upserts_each_version_once_and_supports_time_travel(
    spark, tmp_path
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    schema = schemas.build_schema(key=schemas.LONG, amount=schemas.LONG)
    table = KeyedTable(spark, str(tmp_path), schema, sum_by_key, snapshot_every=2)
    assert (table.version(), table.read().collect()) == (-1, [])
    for version in (0, 1, 1, 2, 0, 3):
        table.upsert(
            version, make_dataframe(spark, [(0, 1), (version + 1, 10)], schema)
        )
    assert sorted(table.read().collect()) == [
        (0, 4),
        (1, 10),
        (2, 10),
        (3, 10),
        (4, 10),
    ]
    assert sorted(table.read(version=1).collect()) == [(0, 2), (1, 10), (2, 10)]
    assert [
        [part.last for part in backing_table.parts()]
        for backing_table in (table.snapshots, table.changes)
    ] == [[2, 0], [3, 1]]


def test_batch_compaction_tolerates_incomplete_write_and_limits_directory_listings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SPANS", (9, 3))
    table = BatchTable(
        spark,
        str(tmp_path),
        schemas.build_schema(id=schemas.LONG, odd=schemas.LONG),
        ["odd"],
    )
    for batch_id in range(23):
        table.append(
            batch_id,
            spark.range(batch_id, batch_id + 1, numPartitions=1).selectExpr(
                "id", "id % 2 AS odd"
            ),
        )
        if batch_id == 4:
            next(tmp_path.rglob("batch=1-3/*/_SUCCESS")).unlink()
            assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3, 4]

    listing_calls = []
    original_matching_paths = tables.matching_paths
    monkeypatch.setattr(
        tables,
        "matching_paths",
        lambda *args: listing_calls.append(args) or original_matching_paths(*args),
    )
    assert [(part.first, part.last) for part in table.parts()] == [
        (22, 22),
        (19, 21),
        (10, 18),
        (1, 9),
        (0, 0),
    ]
    assert len(listing_calls) <= 10
    assert sorted(table.read().collect()) == [
        (batch_id, batch_id % 2) for batch_id in range(23)
    ]
    assert sorted(row.id for row in table.read(8, 13).collect()) == [
        8,
        9,
        10,
        11,
        12,
        13,
    ]


def test_digest_index_scan_is_pruned_for_late_rows_in_every_month(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(digests, "ENTRIES_PER_FILE", 100)
    history = [sale(i, 45000 + i // 5) for i in range(3650)]
    late_sales = [sale(10_000 + day, 45000 + day) for day in range(0, 730, 28)]
    ledger = SalesLedger(spark, str(tmp_path))
    ledger.merge(make_dataframe(spark, history, RAW_SCHEMA), None)

    lookup_dfs, original_near = [], ledger.index.near
    monkeypatch.setattr(
        ledger.index,
        "near",
        lambda df: lookup_dfs.append(original_near(df)) or lookup_dfs[-1],
    )
    for _ in range(2):
        ledger.merge(
            make_dataframe(spark, [*late_sales, history[7], history[2000]], RAW_SCHEMA),
            None,
        )
    assert len(lookup_dfs[0].inputFiles()) == 2 and lookup_dfs[0].count() == 10
    assert lookup_dfs[1].count() < len(history) / 50
    assert ledger.read().count() == len(history) + len(late_sales)


def test_incremental_outputs_match_full_refresh(spark, tmp_path, monkeypatch):
    unpriced_sales = [
        sale(1, "01-05-2024", price=None),
        sale(2, "02-05-2024", product_id=2, price=None, city=" "),
    ]
    initial_sales = [*unpriced_sales, sale(3, None)]
    incremental_sales = [
        initial_sales[0],
        sale(4, "01-20-2024", customer_id=2, price=None),
        sale(5, "01-05-2025", city="Southwick"),
    ]
    arrivals = [
        row | {"arrival_id": arrival_id, "received_at": NOON_TIMESTAMP}
        for arrival_id, row in enumerate(incremental_sales)
    ]
    newer_updates = [
        (2, NOON_TIMESTAMP, 1, None, None, 30.0),
        (3, NOON_TIMESTAMP, 2, None, None, None),
    ]
    older_updates = [(1, NOON_TIMESTAMP, 1, None, None, 20.0)]
    product_rows = make_product_rows((1, 10.0), (2, 5.0))
    output_dir = tmp_path / "out"
    input_dir = write_landing_folder(
        tmp_path / "in",
        initial_sales,
        product_details=product_rows,
        feed_arrivals=arrivals[2:],
        product_updates=newer_updates,
    )
    interrupt_next_write(monkeypatch, "changes")
    with pytest.raises(OSError, match="stopped for the test"):
        deliveries.run_delivery_batch(spark, input_dir, str(output_dir), batches=1)

    append_landing_file(tmp_path / "next", "feed_arrivals", arrivals)
    next_input_dir = append_landing_file(
        tmp_path / "next", "product_updates", newer_updates + older_updates
    )
    changes_df = deliveries.run_delivery_batch(spark, next_input_dir, str(output_dir))
    assert sorted(
        row[1:4]
        for row in changes_df.collect()
        if row.report in ("kpi_revenue_by_city", "kpi_mom_growth")
    ) == [
        ("", 5.0, 0.0),
        ("2024-01", 10.0, 60.0),
        ("2024-02", 5.0, 0.0),
        ("2025-01", None, 100.0),
        ("Northby", 110.0, 160.0),
        ("Southwick", None, 100.0),
    ]

    full_input_dir = write_landing_folder(
        tmp_path / "all",
        initial_sales + incremental_sales,
        product_details=make_product_rows((1, 30.0), (2, None)),
    )
    batch.run_feed_batch(spark, full_input_dir, str(tmp_path / "whole"))
    for zone in ("exports", "published/processed"):
        assert read_datasets(output_dir / zone) == read_datasets(
            tmp_path / "whole" / zone
        )


def test_large_delivery_shuffles_only_duplicate_candidates_and_does_not_materialize_ledger(
    spark, tmp_path, as_if_large, compared_feed_rows, monkeypatch
):
    sales_rows = [*map(sale, range(50)), sale(5), sale(50, price=None)]
    input_dir = write_landing_folder(
        tmp_path / "in",
        sales_rows,
        product_updates=[(1, NOON_TIMESTAMP, 1, None, None, 30.0)],
    )
    materialized_inputs = []
    original_materialize = pricing.materialize
    monkeypatch.setattr(
        pricing,
        "materialize",
        lambda df: materialized_inputs.extend(df.inputFiles())
        or original_materialize(df),
    )
    changes_df = deliveries.run_delivery_batch(
        spark, input_dir, str(tmp_path / "out"), batches=1
    )
    assert changes_df.filter("report = 'kpi_revenue_by_city'").first()[1:4] == (
        "Northby",
        5000.0,
        5030.0,
    )
    assert compared_feed_rows == [2, 2]
    assert materialized_inputs and not any(
        "sales_ledger" in file for file in materialized_inputs
    )
