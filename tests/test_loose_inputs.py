"""Tests for feeds with schema drift: string IDs, fractional quantities and extra columns."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NAN,
    RawXmlCell,
    make_arrow_table,
    write_landing_folder,
    make_product_rows,
    sale,
    make_sales_sheets,
    uploads,
    xlsx,
)
from tests.test_batch import read_csv_records
from tillbook import schemas
from tillbook.plans import batch, customers, preparation, products, sales
from tillbook.schemas import DOUBLE, FACT, FEED, TEXT


def write_with_schema_overrides(
    output_dir: Path, name: str, rows: list[dict], base_schema=FEED, **type_overrides
) -> str:
    """Write a Parquet table using `base_schema`, with columns added or retyped by `type_overrides`."""
    output_dir.mkdir(exist_ok=True)
    schema = schemas.build_schema(**schemas.column_types(base_schema) | type_overrides)
    pq.write_table(make_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture
def loose_tables(tmp_path) -> str:
    rows = [
        sale(
            "T1",
            "02-01-2026",
            customer_id="007",
            product_id="01",
            price=None,
            quantity=0.5,
        ),
        sale("T2", customer_id="C9", product_id="1", price=None, quantity=2.0),
        sale("T3", customer_id="C10", product_id="1", price=None, quantity=2.0),
        sale("T4", customer_id="C10", product_id="1", quantity=NAN),
    ]
    write_with_schema_overrides(
        tmp_path / "in",
        "retail_data1",
        rows,
        **dict.fromkeys(schemas.ID_COLUMNS, TEXT),
        quantity=DOUBLE,
    )
    write_with_schema_overrides(
        tmp_path / "in",
        "retail_data2",
        [sale(5, customer_id=7, price=None, quantity=3)],
    )
    product_rows = make_product_rows(("01", 30.0), ("1", 10.0))
    return write_with_schema_overrides(
        tmp_path / "in",
        "product_details",
        product_rows,
        schemas.PRODUCT_SHEET,
        product_id=TEXT,
    )


def test_string_ids_and_fractional_quantities_propagate_to_fact_table_and_segments(
    spark, loose_tables, tmp_path
):
    preparation.build_sales_fact(spark, loose_tables, str(tmp_path / "out"))
    profiles_df = customers.customer_profiles(spark, str(tmp_path / "out"))
    assert sorted(
        profiles_df.select("customer_id", "units", "monetary", "m_score").collect()
    ) == [
        ("007", 0.5, 15.0, 1),
        ("7", 3.0, 30.0, 4),
        ("C10", 2.0, 20.0, 2),
        ("C9", 2.0, 20.0, 3),
    ]


def test_other_jobs_accept_string_ids_and_fractional_quantities(spark, loose_tables):
    assert batch.run_feed_batch(spark, loose_tables).first()[:4] == (5, 4, 85.0, 4)
    assert {
        row.group_id
        for row in customers.link_customer_identities(spark, loose_tables).collect()
    } == {"007"}
    assert products.products_bought_together(spark, loose_tables).collect() == []
    assert preparation.repair_swapped_dates(spark, loose_tables).collect() == []


def test_extra_feed_columns_are_exported_only_when_enabled(spark, tmp_path):
    extra_values = [(" a ", None), (" a ", NAN), (None, 1.5)]
    rows = [
        sale(**{"till.no": till_no, "list_price": price})
        for till_no, price in extra_values
    ]
    write_with_schema_overrides(
        tmp_path / "in",
        "retail_data1",
        rows,
        **{"till.no": TEXT, "list_price": DOUBLE, "REVENUE": TEXT},
    )
    write_with_schema_overrides(tmp_path / "in", "retail_data2", [sale()])
    input_dir = write_with_schema_overrides(
        tmp_path / "in", "product_details", [], schemas.PRODUCT_SHEET
    )
    default_df = batch.export_fact_csv(spark, input_dir, str(tmp_path))
    assert (default_df.columns, default_df.count()) == (FACT.names, 2)
    batch.export_fact_csv(spark, input_dir, str(tmp_path), extra_columns=True)
    records = read_csv_records(tmp_path / "cleaned_retail_data")
    assert list(records[0]) == [*FACT.names, "list_price", "till.no"]
    assert sorted(list(row.values())[-2:] for row in records) == [
        ["", ""],
        ["", " a "],
        ["1.5", ""],
    ]


def test_extra_workbook_columns_are_matched_by_exact_header(spark, tmp_path):
    def make_workbook(extra_headers: list, *extra_values: list) -> bytes:
        header, base_row = make_sales_sheets([sale()])["retail_data1"]
        return xlsx(
            make_sales_sheets()
            | {
                "retail_data1": [
                    header + extra_headers,
                    *(base_row + cells for cells in extra_values),
                ]
            }
        )

    valid_workbook = make_workbook(
        ["note", "Note", "note", "EMAIL", "Year", 5, ""],
        ["a,b", 2.5, "second", "x", "x", "x", "x"],
        [7.0, RawXmlCell('t="b"><v>1</v>')],
        ["N/A", RawXmlCell('t="e"><v>#REF!</v>')],
    )
    rejected_workbook = xlsx({"retail_data1": [[*FEED.names, "unseen"]]})
    input_dir = write_landing_folder(
        tmp_path / "in",
        workbooks=uploads(
            valid_workbook,
            valid_workbook,
            make_workbook(["blank"], []),
            rejected_workbook,
        ),
    )
    rows = batch.carry_extra_columns(spark, input_dir, str(tmp_path)).collect()
    assert sorted(row.extras for row in rows) == [
        "",
        "Note=1;note=7",
        "Note=2.5;note=a,b",
    ]
    assert list(read_csv_records(tmp_path / "cleaned_retail_data")[0]) == [
        *FACT.names,
        "Note",
        "blank",
        "note",
    ]
    assert pq.read_table(tmp_path / "rejected_workbooks")[
        "workbook_id"
    ].to_pylist() == [4]


def test_input_path_is_not_treated_as_glob_pattern(spark, tmp_path):
    write_landing_folder(tmp_path / "in a", [sale(price=1.0)])
    assert sales.revenue_by_city(
        spark, write_landing_folder(tmp_path / "in [a]", [sale()])
    ).collect() == [("Northby", 100.0, 1)]
