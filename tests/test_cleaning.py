"""Test data cleaning and downstream reports on a dataset small enough to verify by hand."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.builders import NAN, RAW_SCHEMA, make_dataframe, make_product_rows, sale
from tests.comparing import assert_tables_equal, run_sql
from tillbook import schemas
from tillbook.operators import cleaning, feeds, pricing, profiling, rejections, reports
from tillbook.plans import sql
from tillbook.sources.tables import conform_to_schema, read_feeds
from tillbook.storage import materialize

SALES = [
    sale(1),
    sale(1),
    sale(1, source="retail_data2"),
    sale(1, payment_status="failed"),
    sale(1, category="electronics"),
    sale(2, payment_status="Successful"),
    sale(3, product_id=2, price=None, quantity=2, discount=0.1, category="FURN"),
    sale(4, product_id=9, price=None, category="Toys"),
    sale(5, quantity=0),
    sale(6, quantity=-1),
    sale(7, discount=1.0),
    sale(8, discount=1.5),
    sale(9, discount=None),
    sale(10, 45997.9),
    sale(11, "2026-02-19"),
    sale(12, category=None),
]


def rows(df):
    return [tuple(row) for row in df.collect()]


@pytest.fixture(scope="module")
def raw(spark):
    return materialize(make_dataframe(spark, SALES, RAW_SCHEMA))


@pytest.fixture(scope="module")
def products(spark):
    return materialize(
        make_dataframe(
            spark,
            make_product_rows((1, 100.0), (2, 40.0), (2, 50.0)),
            schemas.PRODUCT_SHEET,
        )
    )


@pytest.fixture(scope="module")
def fact(raw, products):
    return materialize(cleaning.sales_fact(raw, products))


def test_fact_table_matches_declared_schema(fact):
    assert fact.schema.simpleString() == schemas.FACT.simpleString()


def test_funnel_attributes_each_rejected_row_to_first_failed_check(raw):
    assert rows(rejections.cleaning_funnel(raw)) == [
        (1, "payment_status", 16, 2, 14, None),
        (2, "duplicate", 14, 1, 13, None),
        (3, "quantity", 13, 2, 11, None),
        (4, "discount", 11, 2, 9, 1),
    ]


def test_repeated_invalid_rows_are_quarantined_as_duplicates(spark):
    raw_df = make_dataframe(
        spark, [sale(quantity=0)] * 3 + [sale(payment_status=None)] * 2, RAW_SCHEMA
    )
    reasons = sorted(
        row.reason for row in rejections.get_rejected_rows(raw_df).collect()
    )
    assert reasons == [
        "duplicate",
        "duplicate",
        "payment_status",
        "payment_status",
        "quantity",
    ]


def test_core_kpis(fact):
    assert rows(reports.core_kpis(fact)) == [
        (690, 7, 1, 86.25, pytest.approx(1.1 / 9), 10)
    ]


def test_reports_have_expected_sort_order(fact):
    by_category = reports.revenue_by_category(fact).drop("position")
    assert rows(by_category) == [("Electronics", 500), ("Furniture", 90), ("Toys", 0)]
    assert rows(reports.revenue_by_weekend(fact)) == [
        ("Weekday", 590),
        ("Weekend", 100),
    ]
    by_day = reports.revenue_by_day_of_week(fact).collect()
    assert [day.revenue for day in by_day] == [None, None, None, 490, None, 100, None]


def test_month_over_month_growth_spans_gaps_and_year_boundaries(fact):
    growth_df = reports.with_month_over_month_growth(reports.revenue_by_month(fact))
    assert rows(growth_df) == [
        (2025, 12, "Dec", 100, None, None),
        (2026, 2, "Feb", 490, 100, 390.0),
    ]


def test_run_summary_covers_raw_and_cleaned_rows(raw, fact):
    assert rows(reports.run_summary(raw, fact)) == [
        (16, 9, 690, 1, 1, 1, date(2025, 12, 6), date(2026, 2, 19))
    ]


def test_profiles_by_source(raw):
    group_cols = ["source"]
    assert sorted(rows(profiling.count_duplicates(raw, group_cols))) == [
        ("retail_data1", 15, 1),
        ("retail_data2", 1, 0),
    ]
    assert sorted(rows(profiling.count_quantity_violations(raw, group_cols))) == [
        ("retail_data1", 1, 1),
        ("retail_data2", 0, 0),
    ]
    assert rows(profiling.count_nulls(raw, ["price", "category"])) == [
        ("price", 2),
        ("category", 1),
    ]
    assert (None, 1) in rows(profiling.count_by_value(raw, "category"))


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
def test_single_pass_profiles_and_funnel_match_sql(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    results = profiling.build_profiles_and_funnel(read_feeds(spark, input_dir))
    for name, result in zip(("profile_feeds", "cleaning_funnel"), results):
        assert_tables_equal(result.toArrow(), run_sql(sql.statement(name), input_dir))


@pytest.mark.parametrize(
    "columns",
    [["city"], ["revenue", "is_weekend"], ["phone_masked", "price", "source"]],
)
def test_column_pruning_does_not_change_rows(raw, products, fact, columns):
    pruned_df = cleaning.sales_fact(raw, products, columns)
    assert sorted(rows(pruned_df), key=repr) == sorted(
        rows(fact.select(*columns)), key=repr
    )


def test_hash_based_deduplication_matches_distinct(spark):
    string_pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    values = [
        (1, *pair, number)
        for pair in string_pairs
        for number in (None, NAN, 0.0, -0.0, 1.0)
    ]
    df = make_dataframe(
        spark, values * 2, "kept long, a string, `b.c` string, x double"
    )
    assert feeds.drop_exact_duplicates(df).count() == 24
    assert feeds.drop_exact_duplicates(df, keep=["kept"]).count() == 24


def test_extra_columns_are_preserved_and_used_in_deduplication(raw, products):
    combined_df = feeds.union_sources(
        {"a": raw.withColumn("till", F.lit(7)), "b": raw}
    ).withColumn("source", F.lit("x"))
    assert sorted(
        rows(cleaning.sales_fact(combined_df, products).groupBy("till").count()),
        key=repr,
    ) == [(7, 8), (None, 8)]


def test_conflicting_prices_raise_without_ordering(raw, products):
    with pytest.raises(
        SparkRuntimeException, match="conflicting price values for product_id 2"
    ):
        pricing.impute_from_dimension(raw, products).collect()


def test_input_schema_is_validated_eagerly(raw):
    invalid_df = raw.drop("city").withColumn("quantity", F.lit("two"))
    with pytest.raises(
        schemas.SchemaError,
        match="feed: quantity is string, expected bigint; city is missing",
    ):
        conform_to_schema(invalid_df, schemas.FEED, "feed")


@pytest.mark.parametrize(
    "plain",
    ["45997", "'12-06-2025'", "DATE '2025-12-06'", "TIMESTAMP_NTZ '2025-12-06'"],
)
def test_scalar_date_column_is_parsed_by_data_type(raw, plain):
    feed_df = conform_to_schema(
        raw.withColumn("transaction_date", F.expr(plain)), schemas.FEED, "feed"
    )
    assert cleaning.repair_sales(feed_df.select("transaction_date")).first()[
        0
    ] == datetime(2025, 12, 6)
