"""Approximate aggregations stay within their error bounds of the exact results."""

import numpy as np
import pytest

from tests.comparing import sql_frame
from tillbook.plans import estimates


@pytest.fixture(params=["large_sample", "awkward_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def rank_error(values, value, quantile: float) -> float:
    """Return the distance from the target rank for `quantile` to the nearest rank of `value` in `values`."""
    min_rank = (values < value).sum() + 1
    max_rank = (values <= value).sum()
    assert min_rank <= max_rank, f"{value} is not one of the values"
    return max(min_rank - quantile * len(values), quantile * len(values) - max_rank, 0)


def test_distinct_counts(spark, folder):
    fact_pdf = sql_frame("fact", folder).assign(everything=0)
    approx = {
        tuple(row[:3]): row[3:]
        for row in estimates.approx_distinct_kpis(spark, folder).collect()
    }
    exact = {}
    for grain, group_cols in {
        "month_city": ["period", "city"],
        "month": ["period"],
        "city": ["city"],
        "all": [],
    }.items():
        for group_values, group_pdf in fact_pdf.groupby([*group_cols, "everything"]):
            key = dict(zip(group_cols, group_values))
            counts = (
                len(group_pdf),
                group_pdf.customer_id.nunique(),
                group_pdf.transaction_id.nunique(),
            )
            exact[grain, key.get("period"), key.get("city")] = counts
    assert {key: counts[0] for key, counts in approx.items()} == {
        key: counts[0] for key, counts in exact.items()
    }
    exact_distinct = np.array([counts[1:] for counts in exact.values()])
    errors = abs(np.array([approx[key][1:] for key in exact]) - exact_distinct)
    assert (errors <= np.maximum(0.1 * exact_distinct, 3)).all()
    assert (errors <= np.maximum(0.03 * exact_distinct, 1)).mean() >= 0.95


def test_empty_table_returns_grand_total_row(spark, empty_tables):
    assert estimates.approx_distinct_kpis(spark, empty_tables).collect() == [
        ("all", None, None, 0, 0, 0)
    ]


def test_order_value_quantiles(spark, folder):
    sales_pdf = sql_frame("build_sales_fact", folder).dropna(
        subset=["category", "revenue"]
    )
    approx_pdf = (
        estimates.approx_order_value_quantiles(spark, folder)
        .toPandas()
        .sort_values("pct")
    )
    assert set(approx_pdf.category) == set(sales_pdf.category)
    for category, quantiles_pdf in approx_pdf.groupby("category"):
        values = sales_pdf.revenue[sales_pdf.category == category]
        assert (
            list(quantiles_pdf.pct) == [25, 50, 75, 95, 99]
            and quantiles_pdf.order_value.is_monotonic_increasing
        )
        for row in quantiles_pdf.itertuples():
            assert row.row_count == len(values)
            assert (
                rank_error(values, row.order_value, row.pct / 100)
                <= 0.001 * len(values) + 1
            )


def test_rfm_score_thresholds_approximate_quartiles(spark, folder):
    exact_pdf = (
        sql_frame("rfm_metrics", folder)
        .dropna(subset="recency")
        .sort_values("customer_id")
    )
    approx_pdf = (
        estimates.approx_rfm_segments(spark, folder)
        .toPandas()
        .sort_values("customer_id")
    )
    buckets_by_metric = {
        "recency": 4 - approx_pdf.r_score,
        "frequency": approx_pdf.f_score - 1,
        "monetary": approx_pdf.m_score - 1,
    }
    for metric, buckets in buckets_by_metric.items():
        values = approx_pdf[metric]
        assert list(values) == list(exact_pdf[metric])
        for quartile in (1, 2, 3):
            threshold = values[buckets < quartile].max()
            assert ((values > threshold) == (buckets >= quartile)).all()
            assert (
                rank_error(values, threshold, quartile / 4) <= 0.005 * len(values) + 1
            )


def test_heavy_hitters(spark, folder):
    raw_pdf = sql_frame("union_feeds", folder)
    heavy_hitters = estimates.approx_heavy_hitters(spark, folder).collect()
    for dimension in ("customer_id", "product_id"):
        exact_counts = raw_pdf[dimension].value_counts().to_dict()
        approx_counts = {
            row.id: row.row_estimate
            for row in heavy_hitters
            if row.dimension == dimension
        }
        assert (
            set()
            < {
                key
                for key, count in exact_counts.items()
                if count >= 0.01 * len(raw_pdf)
            }
            <= set(approx_counts)
        )
        for key, estimate in approx_counts.items():
            assert exact_counts[key] >= 0.005 * len(raw_pdf) and abs(
                estimate - exact_counts[key]
            ) <= 0.002 * len(raw_pdf)
