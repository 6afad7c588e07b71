"""End-to-end tests for the batch run, its output files and the CLI. All names and contact details are fictional."""

import csv
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import (
    RAW_SCHEMA,
    make_dataframe,
    write_landing_folder,
    make_product_rows,
    sale,
    make_sales_sheets,
    uploads,
    xlsx,
)
from tillbook import cli
from tillbook.plans import batch
from tillbook.schemas import FACT
from tillbook.sinks.publishing import Publisher

EXPECTED_DATASETS = {
    *(
        f"audit/{name}"
        for name in ("feed_profiles", "cleaning_funnel", "manifest", "run_summary")
    ),
    *(
        f"exports/kpi_{name}"
        for name in (
            "revenue_by_category",
            "revenue_by_city",
            "top_products",
            "mom_growth",
        )
    ),
    *(
        f"published/processed/kpi_{name}"
        for name in ("revenue_by_category", "top_products")
    ),
    *(f"{zone}/cleaned_retail_data" for zone in ("exports", "published/processed")),
    *(f"{zone}/rfm_segments" for zone in ("exports", "published/processed")),
}


def list_complete_datasets(root: Path) -> set[str]:
    return {str(marker.parent.relative_to(root)) for marker in root.rglob("_SUCCESS")}


def read_csv_records(folder: Path) -> list[dict]:
    """Read a dataset's CSV files in filename order using the standard library parser."""
    records = []
    for file in sorted(folder.glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file, strict=True)
    return records


def read_datasets(root: Path) -> dict[str, list[str]]:
    def read_dataset(folder: Path) -> list[dict]:
        return (
            read_csv_records(folder)
            if any(folder.glob("*.csv"))
            else pq.read_table(folder).to_pylist()
        )

    return {
        name: sorted(map(repr, read_dataset(root / name)))
        for name in list_complete_datasets(root)
    }


def test_fact_export_is_standard_csv(spark, tmp_path):
    names = [
        'a "b", c',
        "back\\slash\\",
        'x\\",y',
        "cr\rlf\r\nend",
        "lone\rcr",
        "nul\x00byte",
        "\ufeffé青",
    ]
    sales = [
        sale(n, datetime(2024, 3, 9, 17, 5, 0, n * 500), customer_name=name)
        for n, name in enumerate(names)
    ]
    sales.append(sale(9, None, price=674462500.0, payment_method=" card ", city=" "))
    batch.export_fact_csv(
        spark, write_landing_folder(tmp_path / "in", sales), str(tmp_path)
    )
    *name_rows, high_price_row = sorted(
        read_csv_records(tmp_path / "cleaned_retail_data"),
        key=lambda row: row["transaction_id"],
    )
    assert list(high_price_row) == FACT.names
    assert [row["customer_name"] for row in name_rows] == names
    assert [row["transaction_date"] for row in name_rows[:2]] == [
        "2024-03-09 17:05:00",
        "2024-03-09 17:05:00.0005",
    ]
    assert (
        high_price_row.items()
        >= {
            "revenue": "674462500.00",
            "payment_method": " card ",
            "city": "",
            "year": "",
        }.items()
    )


def test_reports_preserve_sort_order_across_files(
    spark, small_sample, tmp_path, as_if_large
):
    batch.export_kpi_reports(spark, small_sample, str(tmp_path))
    sort_keys = {
        "kpi_revenue_by_category": lambda row: (
            -float(row["Total Revenue"]),
            row["Category"],
        ),
        "kpi_revenue_by_city": lambda row: (-float(row["Total Revenue"]), row["City"]),
        "kpi_top_products": lambda row: (
            -float(row["Total_Revenue"]),
            row["product_name"],
        ),
        "rfm_segments": lambda row: int(row["customer_id"]),
        "kpi_mom_growth": lambda row: (int(row["year"]), int(row["month"])),
    }
    for name, sort_key in sort_keys.items():
        records = read_csv_records(tmp_path / name)
        assert len(records) > 4 and records == sorted(records, key=sort_key)
    assert len(list((tmp_path / "rfm_segments").glob("*.csv"))) > 1


def test_rerun_recovers_from_partial_failure(spark, tmp_path):
    sales = [
        sale(1),
        sale(1),
        sale(2, price=None, customer_id=2, source="retail_data2"),
        sale(3, None),
    ]
    input_dir = write_landing_folder(
        tmp_path / "in", sales, product_details=make_product_rows((1, 40.0))
    )
    output_dir = tmp_path / "out"
    summary = batch.run_feed_batch(spark, input_dir, str(output_dir)).collect()
    assert summary == [(4, 3, 240.0, 2, 1, 1, date(2026, 2, 19), date(2026, 2, 19))]
    first_run = read_datasets(output_dir)
    assert set(first_run) == EXPECTED_DATASETS | {
        f"published/raw/{name}" for name in batch.INPUT_TABLES
    }
    assert len(first_run["published/raw/retail_data1"]) == 3
    datasets_with_pii = {
        name
        for name, rows in first_run.items()
        if "a@example.com" in str(rows) or "9876543210" in str(rows)
    }
    assert datasets_with_pii == {
        "published/raw/retail_data1",
        "published/raw/retail_data2",
    }

    (tmp_path / "blocked").write_text("a file where the folder should be")
    with pytest.raises(Py4JJavaError):
        batch.run_feed_batch(
            spark,
            write_landing_folder(tmp_path / "other", [sale(on=45000)]),
            str(output_dir),
            str(tmp_path / "blocked"),
        )
    assert read_datasets(output_dir) != first_run
    assert (
        cli.main(["run_feed_batch", "--input", input_dir, "--output", str(output_dir)])
        == 0
    )
    assert read_datasets(output_dir) == first_run


def test_workbooks_are_processed_as_single_batch(spark, tmp_path):
    older_workbook = xlsx(
        make_sales_sheets(
            [sale(1), sale(2, price=None)], [(1, 10.0), (1, 20.0), (1, 30.0)]
        )
    )
    newer_workbook = xlsx(make_sales_sheets([], [(1, 7.0)]))
    input_dir = write_landing_folder(
        tmp_path / "in",
        workbooks=uploads(
            older_workbook, older_workbook, newer_workbook, newer_workbook[:99]
        ),
    )
    output_dir = tmp_path / "out"
    with pytest.raises(batch.RejectedWorkbooks, match="upload 4.xlsx: unreadable"):
        batch.run_workbook_batch(spark, input_dir, str(output_dir), strict=True)
    assert not output_dir.exists()

    assert batch.run_workbook_batch(spark, input_dir, str(output_dir)).first()[:5] == (
        3,
        1,
        4,
        2,
        107.0,
    )
    assert list_complete_datasets(output_dir) == EXPECTED_DATASETS | {
        "audit/rejected_workbooks",
        "published/raw/workbooks",
    }
    published = pq.read_table(output_dir / "published/raw/workbooks").sort_by(
        "workbook_id"
    )
    assert published.to_pylist() == uploads(
        older_workbook, older_workbook, newer_workbook
    )


def test_publishing_is_idempotent_and_raw_data_is_optional(spark, tmp_path):
    input_dir = write_landing_folder(
        tmp_path / "in", [sale(1, customer_name="two\nlines"), sale(2)]
    )
    output_dir = tmp_path / "new" / "place"
    for _ in range(2):
        manifest = batch.publish_datasets(
            spark, input_dir, output_dir.as_uri(), publish_raw=False, file_format="csv"
        ).collect()
        expected_counts = {
            "cleaned_retail_data": 2,
            "rfm_segments": 1,
            "kpi_revenue_by_category": 1,
            "kpi_top_products": 1,
        }
        assert {row.dataset: row.row_count for row in manifest} == expected_counts
        assert all(
            row.path == f"{output_dir.as_uri()}/processed/{row.dataset}"
            for row in manifest
        )
    assert not (output_dir / "raw").exists()


def test_unmasked_pii_cannot_be_published_as_processed(spark, tmp_path):
    with pytest.raises(ValueError, match="unmasked email and phone"):
        Publisher(str(tmp_path)).processed(
            make_dataframe(spark, [sale()], RAW_SCHEMA), "sales"
        )


def test_cli_fails_on_missing_input(spark, tmp_path, capsys):
    assert (
        cli.main(
            [
                "run_feed_batch",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "retail_data1.parquet" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_cli_passes_options_and_does_not_overwrite_existing_output(spark, tmp_path):
    input_dir = write_landing_folder(
        tmp_path / "in",
        [sale(n, product_name=f"item {n}", price=float(n)) for n in range(5)],
    )
    command = [
        "top_products",
        "--input",
        input_dir,
        "--save-to",
        str(tmp_path),
        "--save-as",
        "csv",
    ]
    assert cli.main([*command, "--k", "2"]) == 0
    assert cli.main([*command, "--k", "1"]) == 1
    assert [
        row["product_name"] for row in read_csv_records(tmp_path / "top_products")
    ] == ["Item 4", "Item 3"]
    args = cli.build_parser().parse_args(
        ["segment_migration", "--input", input_dir, "--cutoffs", "2025-01-01"]
    )
    assert args.cutoffs == [date(2025, 1, 1)]
