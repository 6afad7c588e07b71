"""Test workbook validation and parsing. The corrupt files and phone numbers are synthetic."""

import re
import shutil
import tracemalloc
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests import plain_workbooks
from tests.builders import (
    RawXmlCell,
    make_arrow_table,
    make_dataframe,
    write_landing_folder,
    sale,
    make_sales_sheets,
    uploads,
    xlsx,
)
from tests.comparing import assert_tables_equal
from tests.test_query_plans import explain_plan
from tillbook import schemas
from tillbook.operators import shaping
from tillbook.plans import uploads as jobs
from tillbook.sources import workbooks
from tillbook.sources.xlsx import PARTS_PER_BATCH, ROWS_PER_PART, unpack_workbooks

HEADER = schemas.FEED.names


@pytest.fixture
def unpack(spark):
    return lambda *contents: workbooks.unpack(
        make_dataframe(spark, uploads(*contents), schemas.WORKBOOKS)
    )


@pytest.fixture
def read_column(unpack):
    """Return a function that writes cells to one column of a feed sheet and returns their parsed values."""

    def read(column, cells, **options):
        sheet_rows = [
            [value if name == column else "x" for name in HEADER] for value in cells
        ]
        df = workbooks.transactions(
            unpack(
                xlsx(
                    make_sales_sheets() | {"retail_data1": [HEADER, *sheet_rows]},
                    **options,
                )
            )
        )
        return [value for _, value in sorted(df.select("row_no", column).collect())]

    return read


def test_validation_assigns_first_matching_status(unpack):
    valid_sheets = make_sales_sheets(
        [sale(), sale(), sale(source="retail_data2")], [(1, 5.0)]
    )
    no_second_feed = {
        name: rows for name, rows in valid_sheets.items() if name != "retail_data2"
    }
    cases = [
        (xlsx(valid_sheets | {"notes": "<not xml"}), "ok", 1, 2, 1),
        (xlsx(make_sales_sheets()), "ok", 0, 0, 0),
        (b"", "unreadable"),
        (b"transaction_id,price\n1,2\n", "unreadable"),
        (xlsx(valid_sheets)[:-40], "unreadable"),
        (
            xlsx(no_second_feed | {"retail_data1": "<worksheet><sheetData><row>"}),
            "unreadable",
        ),
        (
            xlsx(
                valid_sheets
                | {"retail_data2": [HEADER, [RawXmlCell('t="s"><v>99</v>')]]}
            ),
            "unreadable",
        ),
        (xlsx(no_second_feed | {"retail_data1": [HEADER[1:]]}), "missing_sheet"),
        (xlsx(no_second_feed | {"Retail_Data2": [HEADER]}), "missing_sheet"),
        (
            xlsx(valid_sheets | {"product_details": [("product_id", "Price")]}),
            "missing_column",
        ),
        (xlsx(valid_sheets | {"retail_data2": [[], HEADER]}), "missing_column"),
        (xlsx(valid_sheets | {"retail_data2": []}), "missing_column"),
    ]
    parts_df = unpack(*(case[0] for case in cases))
    results = sorted(workbooks.validate(parts_df).drop("file_name", "error").collect())
    assert [
        tuple(value for value in row[1:] if value is not None) for row in results
    ] == [case[1:] for case in cases]
    assert {
        row.workbook_id
        for row in workbooks.transactions(parts_df).select("workbook_id").collect()
    } == {1}


def test_columns_resolve_to_first_matching_header(unpack):
    sheet = [
        ("note", "price", None, "product_id", "price"),
        ("first", 1.5, "stray", 7, 99),
        (),
        (None, RawXmlCell('s="3">')),
        (None, None, None, None, None, "beyond the header"),
        (None, RawXmlCell('t="e"><v>#DIV/0!</v>')),
    ]
    rows = workbooks.products(
        unpack(xlsx(make_sales_sheets() | {"product_details": sheet}))
    ).collect()
    assert sorted(rows) == [
        (1, 2, 7, None, None, 1.5),
        (1, 5, None, None, None, None),
        (1, 6, None, None, None, None),
    ]


def test_parses_text_cells(read_column):
    shared_strings = [
        "<t>shared</t>",
        '<r><t xml:space="preserve">bo </t></r><r><t>ld</t></r><rPh><t>hint</t></rPh>',
    ]
    cases = {
        " padded\t": " padded\t",
        "a_x000D_b _x005F_x000D_": "a\rb _x000D_",
        RawXmlCell('t="s"><v>0</v>'): "shared",
        RawXmlCell('t="s"><v>1</v>'): "bo ld",
        RawXmlCell('t="str"><f>A1</f><v>stored</v>'): "stored",
        9876543210: "9876543210",
        RawXmlCell("><v>9.87654321E+9</v>"): "9876543210",
        "na": "na",
        **dict.fromkeys(
            (
                "",
                "N/A",
                "nan",
                "None",
                1.5,
                RawXmlCell('t="b"><v>1</v>'),
                RawXmlCell('s="1"><v>45000</v>'),
            )
        ),
    }
    assert read_column("phone", cases, strings=shared_strings) == list(cases.values())


def test_parses_numeric_cells(read_column):
    quantity_cases = {
        3: 3,
        "-4": -4,
        "5.0": 5,
        RawXmlCell("><f>2*3</f><v>6</v>"): 6,
        2**63 - 1: 2**63 - 1,
    }
    quantity_cases |= dict.fromkeys(
        (
            2.5,
            "2.5",
            " 7",
            "7d",
            "tbd",
            2**63,
            RawXmlCell("><f>1+1</f>"),
            RawXmlCell('t="e"><v>#N/A</v>'),
        )
    )
    assert read_column("quantity", quantity_cases) == list(quantity_cases.values())
    price_cases = {
        0.1: 0.1,
        "12.50": 12.5,
        RawXmlCell('s="3"><v>1E-3</v>'): 0.001,
        **dict.fromkeys(("NaN", "Infinity", "1,200")),
    }
    assert read_column("price", price_cases) == list(price_cases.values())


def test_date_cells_populate_at_most_one_struct_field(read_column):
    cases = {
        45997.9: (45997.9, None, None),
        RawXmlCell('s="3"><v>45997</v>'): (45997, None, None),
        "45997": (None, "45997", None),
        RawXmlCell('s="1"><v>45997</v>'): (None, None, datetime(2025, 12, 6)),
        RawXmlCell('s="2"><v>45361.104166666664</v>'): (
            None,
            None,
            datetime(2024, 3, 10, 2, 30),
        ),
        RawXmlCell('s="1"><v>1</v>'): (None, None, datetime(1900, 1, 1)),
        RawXmlCell('t="d"><v>2024-05-06T07:08:09</v>'): (
            None,
            None,
            datetime(2024, 5, 6, 7, 8, 9),
        ),
        RawXmlCell('s="1"><v>3000000000</v>'): (None, None, None),
        "N/A": (None, None, None),
    }
    assert read_column("transaction_date", cases) == list(cases.values())


def test_1904_date_system_shifts_only_date_formatted_cells(read_column):
    actual = read_column(
        "transaction_date", [RawXmlCell('s="1"><v>1.5</v>'), 1.5], date1904=True
    )
    assert actual == [(None, None, datetime(1904, 1, 2, 12)), (1.5, None, None)]


def test_multi_batch_sheet_round_trips(unpack):
    transaction_ids = range(PARTS_PER_BATCH * ROWS_PER_PART + 5)
    sales = [
        sale(n, 45000 + n / 8, customer_name=f"<é & {n}>", price=n / 7)
        for n in transaction_ids
    ]
    actual = (
        workbooks.transactions(unpack(xlsx(make_sales_sheets(sales))))
        .toArrow()
        .sort_by("row_no")
        .to_pylist()
    )
    null_date_cell = dict.fromkeys(schemas.DATE_CELL.names)
    assert actual == [
        row
        | {
            "workbook_id": 1,
            "row_no": row_no,
            "transaction_date": null_date_cell | row["transaction_date"],
        }
        for row_no, row in enumerate(sales, start=2)
    ]


@pytest.mark.parametrize(
    ("cells", "ending"), [(3_000_000, ""), (150_000, "</row></sheetData></worksheet>")]
)
def test_huge_row_uses_bounded_memory_and_is_unreadable_only_if_truncated(
    cells, ending
):
    xml_prefix = '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData><row r="2">'
    upload_rows = uploads(
        xlsx({"stock": xml_prefix + "<c><v>1</v></c>" * cells + ending}),
        xlsx({"stock": [["a"], [1], [2]]}),
    )
    batches = make_arrow_table(upload_rows, schemas.WORKBOOKS).to_batches()
    tracemalloc.start()
    huge_part, valid_part = (
        batch.to_pylist()[0]
        for batch in unpack_workbooks(batches, ["stock"], ["stock"])
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        peak_bytes < 8 * 2**20
        and (huge_part["error"] is None) == bool(ending)
        and len(valid_part["rows"]) == 2
    )


def test_unrequested_sheets_are_counted_but_emit_no_cells(spark):
    workbooks_df = make_dataframe(
        spark,
        uploads(xlsx(make_sales_sheets([sale(), sale()], [(1, 2.0)]))),
        schemas.WORKBOOKS,
    )
    for requested_sheets in ([], [schemas.PRODUCT_SHEET_NAME]):
        parts_df = workbooks.unpack(workbooks_df, emit=requested_sheets)
        assert [
            part.sheet for part in parts_df.collect() if part.rows
        ] == requested_sheets
        assert workbooks.validate(parts_df).first()[2:6] == ("ok", 1, 2, 0)


def test_assigning_ids_in_large_folder_does_not_shuffle_file_content(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(shaping, "SCAN_TASK_BYTES", 0)
    (tmp_path / "a.xlsx").write_bytes(xlsx(make_sales_sheets([sale()])))
    shuffle_inputs = re.findall(
        r"Exchange\nInput .*",
        explain_plan(jobs.validate_workbooks(spark, str(tmp_path))),
    )
    assert shuffle_inputs and not any(
        "content" in columns for columns in shuffle_inputs
    )


def test_ingestion_reports_rejected_workbooks(spark, tmp_path):
    input_dir = write_landing_folder(
        tmp_path / "in",
        workbooks=uploads(
            b"junk", xlsx(make_sales_sheets([sale()], [(1, 2.0), (1, 3.0)]))
        ),
    )
    products_df = jobs.ingest_workbook_products(spark, input_dir, str(tmp_path / "out"))
    assert sorted(products_df.select("workbook_id", "row_no", "price").collect()) == [
        (2, 2, 2.0),
        (2, 3, 3.0),
    ]
    [rejected] = pq.read_table(tmp_path / "out" / "rejected_workbooks").to_pylist()
    assert (rejected["file_name"], rejected["status"]) == (
        "upload 1.xlsx",
        "unreadable",
    )


def test_folder_validation_reports_every_workbook_including_empty_files(
    spark, tmp_path
):
    (tmp_path / "b é+1%.xlsx").write_bytes(xlsx(make_sales_sheets([sale()])))
    (tmp_path / "a.xlsx").write_bytes(b"")
    (tmp_path / "notes.txt").write_text("not a workbook")
    (tmp_path / "later").mkdir()
    shutil.copy(tmp_path / "b é+1%.xlsx", tmp_path / "later" / "c.XLSX")
    assert sorted(
        row[:3] for row in jobs.validate_workbooks(spark, str(tmp_path)).collect()
    ) == [
        (1, "a.xlsx", "unreadable"),
        (2, "b é+1%.xlsx", "ok"),
        (3, "c.XLSX", "ok"),
    ]


def test_folder_without_workbooks_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no workbooks"):
        jobs.validate_workbooks(spark, str(tmp_path))


def test_folder_ingestion_matches_upload_table_ingestion(spark, small_sample, tmp_path):
    table = pq.read_table(Path(small_sample, "workbooks.parquet")).sort_by(
        "workbook_id"
    )
    for i, content in enumerate(table["content"].to_pylist()):
        (tmp_path / f"{i:05}.xlsx").write_bytes(content)
    from_files_df, from_table_df = (
        jobs.ingest_workbook_transactions(spark, str(path))
        for path in (tmp_path, small_sample)
    )
    assert from_table_df.schema.simpleString() == schemas.WORKBOOK_ROWS.simpleString()
    assert_tables_equal(
        from_files_df.drop("workbook_id").toArrow(),
        from_table_df.drop("workbook_id").toArrow(),
    )
    expected_count = (
        jobs.validate_workbooks(spark, small_sample)
        .selectExpr("sum(feed1_rows + feed2_rows)")
        .first()[0]
    )
    assert from_table_df.count() == expected_count > 0


def test_read_workbooks_reads_custom_sheets_and_raises_on_invalid_workbook(
    spark, tmp_path
):
    (tmp_path / "a.xlsx").write_bytes(
        xlsx({"stock": [("unit's weight", "no."), (1.5, 7)]})
    )
    schema = schemas.build_schema(
        **{"no.": schemas.LONG, "unit's weight": schemas.DOUBLE}
    )
    assert workbooks.read_workbooks(
        spark, str(tmp_path), ["stock"], schema
    ).collect() == [(1, "stock", 2, 7, 1.5)]
    (tmp_path / "b.xlsx").write_bytes(xlsx({"notes": []}))
    with pytest.raises(SparkRuntimeException, match="b.xlsx: missing_sheet"):
        workbooks.read_workbooks(spark, str(tmp_path), ["stock"], schema).collect()


def test_sample_workbooks_match_reference_reader(spark, large_sample):
    upload_rows = pq.read_table(Path(large_sample, "workbooks.parquet")).to_pylist()
    reference_results = {
        upload["workbook_id"]: plain_workbooks.read(upload["content"])
        for upload in upload_rows
    }
    statuses = (
        jobs.validate_workbooks(spark, large_sample)
        .select("workbook_id", "status")
        .collect()
    )
    assert dict(statuses) == {
        workbook_id: status for workbook_id, (status, _) in reference_results.items()
    }

    rows = [
        row | {"workbook_id": workbook_id}
        for workbook_id, (_, workbook_rows) in reference_results.items()
        for row in workbook_rows
    ]
    for job, is_product in (
        (jobs.ingest_workbook_transactions, False),
        (jobs.ingest_workbook_products, True),
    ):
        actual_df = job(spark, large_sample)
        expected = [
            row
            for row in rows
            if (row["source"] == schemas.PRODUCT_SHEET_NAME) == is_product
        ]
        assert_tables_equal(
            actual_df.toArrow(), make_arrow_table(expected, actual_df.schema)
        )
