"""Test the scans and shuffles in query plans, since they determine the cost at scale."""

import re

import pytest

from tests.test_joins import fullest_partition
from tillbook.functions.dates import MONTH_DAY_YEAR_PATTERN
from tillbook.operators import pricing
from tillbook.operators.dashboards import slicer_totals
from tillbook.plans import dashboards, estimates, preparation, products, quality, sales
from tillbook.schemas import FEED_NAMES
from tillbook.storage import materialize


def explain_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_report_pushes_down_filters_and_shuffles_only_required_columns(
    spark, small_sample
):
    plan = explain_plan(sales.revenue_by_category(spark, small_sample))
    for pushed_filter in (
        "EqualTo(payment_status,successful)",
        "GreaterThan(quantity,0)",
        "LessThanOrEqual(discount,1.0)",
    ):
        assert plan.count(pushed_filter) == 2
    shuffle_inputs = " ".join(re.findall(r"\) Exchange\nInput .*", plan))
    assert "digest_high" in shuffle_inputs and not re.search(
        "email|phone|customer_name|product_name", shuffle_inputs
    )
    assert "BroadcastHashJoin" in plan and "sha2" not in plan


def test_large_product_sheet_is_not_broadcast(spark, small_sample, as_if_large):
    broadcasts = re.findall(
        r"\) BroadcastExchange\nInput .*",
        explain_plan(sales.revenue_by_category(spark, small_sample)),
    )
    assert broadcasts and not any("price" in columns for columns in broadcasts)


@pytest.mark.parametrize(
    "job",
    [
        preparation.clean_transactions,
        sales.revenue_by_category,
        dashboards.dashboard_products,
    ],
)
def test_each_feed_is_scanned_once_with_large_product_sheet(
    spark, small_sample, as_if_large, monkeypatch, job
):
    plans = []
    monkeypatch.setattr(
        pricing,
        "materialize",
        lambda df: plans.append(explain_plan(df)) or materialize(df),
    )
    final_plan = explain_plan(job(spark, small_sample))
    assert re.findall(
        r"Location: .*(retail_data\d)", "".join([*plans, final_plan])
    ) == list(FEED_NAMES)
    assert re.search(r"hashpartitioning\(product_id#\d+L, _salt", final_plan)


def test_single_column_profile_prunes_other_columns(spark, small_sample):
    schemas = re.findall(
        "ReadSchema: (.*)",
        explain_plan(quality.payment_status_counts(spark, small_sample)),
    )
    assert schemas == ["struct<payment_status:string>"] * 2


def test_top_products_apply_limit_before_shuffle(spark, small_sample):
    assert "TakeOrderedAndProject" in explain_plan(
        products.top_products(spark, small_sample)
    )
    assert re.search(
        r"row_number\(\), 11, Partial",
        explain_plan(products.top_products_by_city(spark, small_sample)),
    )


def test_heavy_hitters_shuffle_only_sketches(spark, small_sample):
    assert "hashpartitioning" not in explain_plan(
        estimates.approx_heavy_hitters(spark, small_sample)
    )


def test_stored_fact_table_supports_pruning_and_reports(
    spark, awkward_tables, tmp_path
):
    march_df = preparation.build_sales_fact(
        spark, awkward_tables, str(tmp_path)
    ).filter("year = 2024 AND month = 3")
    assert re.search(
        r"PartitionFilters: .*year#\d+ = 2024.*month#\d+ = 3", explain_plan(march_df)
    )
    report_df = sales.revenue_by_city(spark, str(tmp_path))
    assert re.findall("ReadSchema: (.*)", explain_plan(report_df)) == [
        "struct<city:string,revenue:decimal(18,2)>"
    ]
    assert report_df.collect() == sales.revenue_by_city(spark, awkward_tables).collect()


@pytest.mark.parametrize(
    "job", [sales.revenue_by_day_of_week, products.product_monthly_growth]
)
def test_filters_do_not_duplicate_expensive_cleaning_expressions(
    spark, small_sample, job
):
    plan = explain_plan(job(spark, small_sample))
    assert plan.count(MONTH_DAY_YEAR_PATTERN) == 1 and plan.count("initcap") <= 1


def test_distinct_customer_count_keeps_partition_size_bounded(spark, monkeypatch):
    fact_df = spark.range(3000).selectExpr(
        *(
            "id AS customer_id",
            "2024 AS year",
            "1 AS month",
            "'Toys' AS category",
            "'Northby' AS city",
        ),
        *("'online' AS purchase_location", "1L AS quantity", "1.00 AS revenue"),
    )
    captured_dfs = []
    original_distinct = type(fact_df).distinct
    monkeypatch.setattr(
        type(fact_df),
        "distinct",
        lambda df: captured_dfs.append(original_distinct(df)) or captured_dfs[-1],
    )
    monkeypatch.setattr(
        "tillbook.operators.dashboards.BUYERS_PER_TASK", 1000, raising=False
    )
    assert [row.customers for row in slicer_totals(fact_df).collect()] == [3000] * 16
    assert max(map(fullest_partition, captured_dfs)) < 2000
