"""Test data builders. All names, addresses and numbers are synthetic."""

import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook import schemas
from tillbook.sources.tables import TABLE_SCHEMAS

NAN = float("nan")
RAW_SCHEMA = schemas.build_schema(
    **schemas.column_types(schemas.FEED), source=schemas.TEXT
)


def cell(value) -> dict | None:
    """Wrap a number, string or datetime in a date cell struct."""
    if value is None or isinstance(value, dict):
        return value
    return {
        (
            "ts"
            if isinstance(value, datetime)
            else "text" if isinstance(value, str) else "num"
        ): value
    }


def sale(transaction_id=1, on="02-19-2026", **changes) -> dict:
    """Build a valid feed row with an amount of 100, dated `on`, with field overrides from `changes`."""
    return {
        "source": "retail_data1",
        "transaction_id": transaction_id,
        "customer_id": 1,
        "customer_name": "Ana Bell",
        "product_id": 1,
        "product_name": "desk lamp",
        "category": "ELEC",
        "price": 100.0,
        "quantity": 1,
        "discount": 0.0,
        "transaction_date": cell(on),
        "payment_status": "successful",
        "payment_method": "card",
        "purchase_location": "online",
        "city": "Northby",
        "email": "a@example.com",
        "phone": "9876543210",
    } | changes


def make_arrival(arrival_id: int, received_at: datetime, **changes) -> dict:
    return sale(**changes) | {"arrival_id": arrival_id, "received_at": received_at}


def make_product_rows(*entries: tuple) -> list[dict]:
    """Build product sheet rows from `(product_id, price)` pairs, preserving their order."""
    return [
        {"row_no": row_no, "product_id": key, "price": price}
        for row_no, (key, price) in enumerate(entries, start=2)
    ]


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType | str
) -> DataFrame:
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_landing_file(folder: Path, table_name: str, rows: Iterable[Mapping]) -> str:
    """Append a Parquet file to a table in the landing folder."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, TABLE_SCHEMAS[table_name]),
        table_dir / f"{len(list(table_dir.iterdir())):03}.parquet",
    )
    return str(folder)


def write_landing_folder(
    folder: Path, sales: Sequence[Mapping] = (), **tables: Iterable[Mapping]
) -> str:
    """Write every table to a landing folder, routing each row of `sales` to the feed named by its `source`."""
    feeds = {
        name: [row for row in sales if row["source"] == name]
        for name in schemas.FEED_NAMES
    }
    for name in TABLE_SCHEMAS:
        append_landing_file(folder, name, (feeds | tables).get(name, ()))
    return str(folder)


class RawXmlCell(str):
    """Raw XML for a workbook cell's attributes and content, written without escaping."""


def _xml_cell(address: str, value) -> str:
    if value is None:
        return ""
    if not isinstance(value, RawXmlCell):
        inline_string = (
            f't="inlineStr"><is><t xml:space="preserve">{escape(str(value))}</t></is>'
        )
        value = inline_string if isinstance(value, str) else f"><v>{value}</v>"
    return f'<c r="{address}" {value}</c>'


def xlsx(
    sheets: Mapping[str, Sequence[Sequence] | str],
    strings: Sequence[str] = (),
    date1904: bool = False,
) -> bytes:
    """Build an XLSX workbook from sheets given as rows or raw XML. Styles 1 and 2 are dates; style 3 is currency."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_rels_xml(targets: Sequence[tuple[str, str]]) -> str:
        indexed_targets = enumerate(targets)
        elements = (
            f'<Relationship Id="r{n}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in indexed_targets
        )
        return f'<Relationships xmlns="{rels_ns}">{"".join(elements)}</Relationships>'

    def build_sheet_xml(rows: Sequence[Sequence]) -> str:
        row_elements = (
            f'<row r="{n}">{"".join(_xml_cell(f"{chr(65 + i)}{n}", value) for i, value in enumerate(row))}</row>'
            for n, row in enumerate(rows, start=1)
        )
        return f'<worksheet {main_xmlns}><sheetData>{"".join(row_elements)}</sheetData></worksheet>'

    sheet_elements = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    sheet_parts = [("worksheet", f"worksheets/s{n}.xml") for n in range(len(sheets))]
    files = {
        "_rels/.rels": build_rels_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><workbookPr date1904="{date1904:d}"/>'
        f"<sheets>{sheet_elements}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            [
                *sheet_parts,
                ("styles", "/xl/styles.xml"),
                ("sharedStrings", "strings.xml"),
            ]
        ),
        "xl/strings.xml": f'<sst {main_xmlns}>{"".join(f"<si>{item}</si>" for item in strings)}</sst>',
        "xl/styles.xml": f'<styleSheet {main_xmlns}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
        '<numFmt numFmtId="165" formatCode="0.00&quot; days&quot;;[Red]\\-0.00"/></numFmts><cellXfs>'
        '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
    }
    for (_, path), rows in zip(sheet_parts, sheets.values()):
        files[f"xl/{path}"] = rows if isinstance(rows, str) else build_sheet_xml(rows)
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for path, xml in files.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def make_sales_sheets(
    sales: Sequence[Mapping] = (), prices: Sequence[tuple] = ()
) -> dict[str, list]:
    """Build the three required sheets, unwrapping each sale's date struct to a plain cell value."""

    def to_sheet_row(row: Mapping) -> list:
        [date_value] = (row["transaction_date"] or {"text": None}).values()
        return [
            date_value if name == "transaction_date" else row[name]
            for name in schemas.FEED.names
        ]

    sheets = {schemas.PRODUCT_SHEET_NAME: [("product_id", "price"), *prices]}
    for name in schemas.FEED_NAMES:
        sheets[name] = [
            schemas.FEED.names,
            *(to_sheet_row(row) for row in sales if row["source"] == name),
        ]
    return sheets


def uploads(*contents: bytes, first_id: int = 1) -> list[dict]:
    return [
        {
            "workbook_id": n,
            "file_name": f"upload {n}.xlsx",
            "received_at": datetime(2026, 3, 1),
            "content": content,
        }
        for n, content in enumerate(contents, start=first_id)
    ]


# Deliberately malformed and extreme synthetic values that exercise edge cases in the jobs.
EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "\t\xa0　",
        "null",
        '""',
        "\\",
        'say "hi", \\"twice\\"',
        "two\nlines",
        "cr\rlf\r\n.",
        "#1",
    ),
    *(
        "'quoted'",
        "\U0001f6d2 cart",
        "～ wave",
        "écran ÉTÉ",
        "b@example.com",
        "call 0123456789",
        "@ 123456789",
    ),
    *("lone\rcr", "\r", "nul\x00byte", "\ufeffmark", '"', '" ,"', "\\n"),
)
EDGE_CASE_IDS = (None, 0, -7, 2**63 - 1, -(2**63))
EDGE_CASE_VALUES = {
    **dict.fromkeys(("transaction_id", "customer_id", "product_id"), EDGE_CASE_IDS),
    **dict.fromkeys(
        ("customer_name", "product_name", "category", "payment_method"), EDGE_CASE_TEXTS
    ),
    **dict.fromkeys(("purchase_location", "city", "email", "phone"), EDGE_CASE_TEXTS),
    "price": (
        None,
        NAN,
        0.0,
        -12.5,
        0.125,
        1.015,
        1e-9,
        12345678.9,
        1e17,
        1e308,
        float("inf"),
        float("-inf"),
    ),
    "quantity": (None, 0, -2, 1000),
    "discount": (None, NAN, -0.1, 1.0, 1.5, 0.125, 0.333, float("inf")),
    "payment_status": (
        None,
        "failed",
        "failed",
        "Successful",
        "successful ",
        "pending",
    ),
    "transaction_date": (
        *map(
            cell,
            (
                None,
                {},
                NAN,
                -1.5,
                0,
                106751.9,
                106752,
                -81182.9,
                -81183,
                3e9,
                float("inf"),
            ),
        ),
        *map(
            cell,
            (
                "",
                "2024-01-05",
                "02-30-2024",
                "1-5-24",
                "1-5-2024 ",
                "1-5-2024\n",
                "09-21-1677",
                "4-11-2262",
            ),
        ),
        *map(
            cell,
            (
                datetime(2024, 3, 10, 2, 30),
                datetime(2024, 10, 1),
                datetime(2023, 12, 31, 23, 59, 59, 999999),
            ),
        ),
        cell(datetime(1066, 10, 14, 9, 0, 0, 120000)),
        {"num": NAN, "text": "06-07-2024"},
        {"num": 1e9, "text": "06-07-2024"},
        {"text": "junk", "ts": datetime(2024, 6, 7)},
    ),
}


def _random_sale(rng: random.Random) -> dict:
    customer_id = rng.choice((1, rng.randint(2, 42), rng.randint(2, 42)))
    product_id = rng.randint(1, 16)
    day = date(2023, 9, 1) + timedelta(days=rng.randrange(0, 480, 13))
    timestamp = datetime(day.year, day.month, day.day, rng.randrange(24))
    name = f"{('usb-c hub', 'oak table', 'kettle', 'rain coat')[product_id % 4]} x{product_id // 2}"
    return sale(
        rng.randint(1, 900),
        rng.choice(
            (
                (day - date(1899, 12, 30)).days + 0.5,
                f"{day.month}-{day.day:02}-{day.year}",
                timestamp,
            )
        ),
        source=rng.choice(schemas.FEED_NAMES),
        customer_id=customer_id,
        product_id=product_id,
        product_name=rng.choice(
            (name, name, name.upper(), f" {name}\t", name[1:], name[::-1])
        ),
        category=rng.choice(
            (("ELEC", "FURN", "HOME", "clothing")[product_id % 4],) * 5
            + ("Electronics", "Toys")
        ),
        price=rng.choice((None, product_id * 9.99, product_id * 9.99, 25.0)),
        quantity=rng.randint(1, 4),
        discount=rng.choice((0.0, 0.0, 0.0713, 0.2471)),
        payment_method=rng.choice(("card", "cash", "Card")),
        purchase_location=rng.choice(("online", " ONLINE", "Offline\xa0")),
        city=rng.choice(("Northby", "Northby ", "northby", "Southwick")),
        email=f"c{customer_id // 2}@example.com",
        phone=f"555{customer_id}",
    )


def write_edge_case_landing(folder: Path, seed: int = 7) -> str:
    """Write small landing tables that cover every kind of edge-case value, duplicate and tie."""
    rng = random.Random(seed)
    sales = [_random_sale(rng) for _ in range(500)]
    for column, values in EDGE_CASE_VALUES.items():
        sales += [
            _random_sale(rng) | {"customer_id": rng.randint(40, 140), column: value}
            for value in values * 2
        ]
    duplicate_overrides = (
        {},
        {},
        {"source": "retail_data2"},
        {"category": "electronics"},
        {"payment_status": "failed"},
    )
    sales += [rng.choice(sales) | rng.choice(duplicate_overrides) for _ in range(250)]
    sales += [
        sale(5, None, price=None),
        sale(5, {"num": NAN}, price=NAN),
        sale(5, {}, price=None),
    ]
    sales += [
        sale(6, email="x", phone=None),
        sale(6, email=None, phone="x"),
        sale(6, email="", phone="x"),
    ]
    sales += [
        sale(7, None, customer_id=500),
        sale(None, customer_id=501),
        sale(8, category="Void", price=1e300),
    ]

    def at_hour(offset: int) -> datetime:
        return datetime(2025, 3, 7) + timedelta(hours=offset)

    arrivals = [rng.choice((rng.choice(sales), _random_sale(rng))) for _ in range(200)]
    arrivals += [
        sale(rng.choice((None, 1, 2, 3)), payment_status=status)
        for status in ("failed", "successful") * 20
    ]
    arrivals += [sale(9, at_hour(0) - timedelta(days=7)), *rng.choices(arrivals, k=40)]
    prices = (None, NAN, 0.0, 9.99, 19.98, 25.0, 30.5)
    products = [
        _random_sale(rng)
        | {"product_id": rng.choice((None, *range(3, 21))), "price": rng.choice(prices)}
        for _ in range(60)
    ]
    updates = [
        row | {"update_id": n, "changed_at": at_hour(24 * rng.randrange(4))}
        for n, row in enumerate(products[30:])
    ]
    arrivals = [
        row | {"arrival_id": n, "received_at": at_hour(2 * rng.randrange(48))}
        for n, row in enumerate(arrivals)
    ]
    return write_landing_folder(
        folder,
        rng.sample(sales, len(sales)),
        product_details=[
            row | {"row_no": n}
            for n, row in zip(rng.sample(range(2, 99), 30), products)
        ],
        product_updates=updates + updates[:5],
        feed_arrivals=arrivals,
        workbooks=uploads(
            xlsx(make_sales_sheets([sale(), sale(2, 45997, price=None)], [(1, 40.0)])),
            b"",
            xlsx({"x": []}),
        ),
    )
