"""Test the persisted star schema and corrected sales tables."""

from datetime import date

import pyarrow.parquet as pq

from tests.builders import make_dataframe, write_landing_folder, sale
from tillbook.operators import corrections, star
from tillbook.plans import warehouse
from tillbook.schemas import FACT, FEED_NAMES


def stored(path, *columns: str) -> list[tuple]:
    return sorted(
        (
            tuple(row.values())
            for row in pq.read_table(path, columns=list(columns)).to_pylist()
        ),
        key=repr,
    )


def test_dimensions_include_latest_values_unsold_products_and_days_without_sales(
    spark, tmp_path
):
    transactions = [
        sale(1, "02-28-2024", customer_name="Abe", city="Oldtown"),
        *(
            sale(2, "03-01-2024", customer_name=name, city=None, product_id=2)
            for name in ("Zoe", "Bea")
        ),
        sale(3, None, city="Anywhere", product_id=None),
        sale(4, None, customer_id=None),
    ]
    product_rows = [
        (2, 1, "old", "FURN", 1.0),
        (3, 1, " oak TABLE", None, 1.0),
        (4, 3, "kettle", "HOME", 1.0),
    ]
    input_dir = write_landing_folder(
        tmp_path / "in", transactions, product_details=product_rows
    )
    output_dir = tmp_path / "out"
    warehouse.build_star_schema(
        spark,
        write_landing_folder(tmp_path / "earlier", [sale(customer_id=7)]),
        str(output_dir),
    )
    assert warehouse.build_star_schema(
        spark, input_dir, str(output_dir)
    ).count() == len(transactions)
    assert stored(
        output_dir / "customers", "customer_id", "customer_name", "customer_city"
    ) == [(1, "Bea", "Oldtown")]
    assert stored(
        output_dir / "products", "product_id", "product_name", "category"
    ) == [
        (1, "Oak Table", "Electronics"),
        (2, "Desk Lamp", "Electronics"),
        (3, "Kettle", "Home Appliances"),
    ]
    assert stored(output_dir / "calendar", "sale_date", "day_of_week") == [
        (date(2024, 2, 28), "Wednesday"),
        (date(2024, 2, 29), "Thursday"),
        (date(2024, 3, 1), "Friday"),
    ]


def test_detects_duplicate_and_missing_dimension_keys(spark):
    sales_df = make_dataframe(
        spark,
        [(1, 1, None), (1, 2, None)],
        "customer_id long, product_id long, sale_date date",
    )
    dimensions = {
        "customers": sales_df,
        "products": sales_df.filter("product_id = 1"),
        "calendar": sales_df.limit(0),
    }
    assert sorted(star.find_key_violations(sales_df, dimensions).collect()) == [
        ("customers", 1, 0),
        ("products", 0, 1),
    ]


def test_change_log_records_every_correction_and_removal(spark, tmp_path):
    invalid_values = {"price": 1000.0, "category": None, "product_name": "desk lmp"}
    transactions = [
        row | {"source": source}
        for row in (sale(1, **invalid_values), sale(None))
        for source in FEED_NAMES
    ]
    input_dir = write_landing_folder(
        tmp_path / "in",
        transactions,
        product_details=[(2, 1, "desk lamp", "ELEC", 100.0)],
    )
    rows = warehouse.apply_audit_corrections(spark, input_dir, str(tmp_path)).collect()
    assert sorted((row.source, *row[-3:]) for row in rows) == [
        ("retail_data1", 100.0, 100.0, ""),
        ("retail_data1", 1000.0, 100.0, "category,price,product_name"),
        ("retail_data2", 100.0, 100.0, ""),
    ]
    assert pq.read_table(tmp_path / "corrected_sales").column_names[:-2] == FACT.names
    columns = ("source", "change", "revenue_change", "value_after", "value_before")
    *changes, removal = stored(tmp_path / "change_log", *columns)
    assert [change[1:] for change in changes] == [
        ("category", 0, "Electronics", None),
        ("price", -900, "100.0", "1000.0"),
        ("product_name", 0, "Desk Lamp", "Desk Lmp"),
    ]
    assert (
        removal[:4] == ("retail_data2", "removed", -1000, None)
        and '"product_name":"Desk Lmp"' in removal[4]
    )


def test_only_invalid_sales_are_shuffled_with_all_columns(
    spark, tmp_path, as_if_large, compared_feed_rows, monkeypatch
):
    invalid_sales = [
        sale(-1, price=0.0),
        sale(-2, category=None),
        sale(-3, product_name="desk lmp", product_id=None),
    ]
    transactions = [
        *map(sale, range(100)),
        sale(5),
        sale(6, source="retail_data2"),
        *invalid_sales,
    ]
    input_dir = write_landing_folder(
        tmp_path / "in",
        transactions,
        product_details=[(2, 1, "desk lamp", "ELEC", 100.0)],
    )
    join_row_counts = []
    original_lookup = corrections.lookup

    def lookup_spy(df, *args):
        if "customer_name" in df.columns:
            join_row_counts.append(df.count())
        return original_lookup(df, *args)

    monkeypatch.setattr(corrections, "lookup", lookup_spy)
    rows = warehouse.apply_audit_corrections(spark, input_dir, str(tmp_path)).collect()
    expected = [
        (-3, "product_name"),
        (-2, "category"),
        (-1, "price"),
        *((i, "") for i in range(100)),
    ]
    assert sorted((row.transaction_id, row.corrections) for row in rows) == expected
    assert (compared_feed_rows, join_row_counts) == ([2], [3, 3])
