"""Evaluate the models on held-out data against simple baselines."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe
from tests.comparing import assert_tables_equal, sql_frame
from tests.conftest import LARGE_DATA_CONF, changed_settings
from tillbook.functions.dates import midnight_literal
from tillbook.functions.text import STANDARD_CATEGORIES
from tillbook.models import clustering, forecast, lapse, recommendations
from tillbook.plans import predictions
from tillbook.plans.base import load_fact
from tillbook.storage import materialize

AUTUMN = datetime(2024, 10, 1)
DECEMBER = datetime(2024, 12, 1)
PURCHASES_SCHEMA = "customer_id long, product_id long, transaction_date timestamp_ntz"


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_clusters_converge_with_lower_inertia_than_rfm_segments(spark, small_sample):
    clusters_pdf = (
        predictions.cluster_customers(spark, small_sample)
        .toPandas()
        .set_index("customer_id")
    )
    segments = (
        sql_frame("rfm_segments", small_sample)
        .set_index("customer_id")
        .segment.dropna()
    )
    log_features = np.log1p(
        clusters_pdf[["recency", "frequency", "monetary"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(clusters_pdf.cluster).mean()
    squared_distances = pd.DataFrame(
        {
            cluster: ((scaled_features - centroid) ** 2).sum(axis=1)
            for cluster, centroid in centroids.iterrows()
        }
    )
    assert set(clusters_pdf.index) == set(segments.index) and list(centroids.index) == [
        1,
        2,
        3,
        4,
    ]
    assert clusters_pdf.groupby("cluster").monetary.mean().is_monotonic_increasing
    assert (squared_distances.idxmin(axis=1) == clusters_pdf.cluster).mean() >= 0.95
    assert compute_inertia(clusters_pdf.cluster) <= compute_inertia(segments)


@pytest.mark.parametrize(
    ("kinds", "clusters"), [(1, {1}), (2, {1, 2}), (30, {1, 2, 3, 4})]
)
def test_all_clusters_are_used_when_customers_share_one_segment(spark, kinds, clusters):
    rows = [(n, 5, 1, 3.0 ** (n % kinds), "At Risk") for n in range(60)]
    segments_df = make_dataframe(
        spark,
        rows,
        "customer_id long, recency long, frequency long, monetary double, segment string",
    )
    clusters_pdf = clustering.cluster_customers(segments_df).toPandas()
    assert (
        set(clusters_pdf.cluster) == clusters
        and (clusters_pdf.groupby("monetary").cluster.nunique() == 1).all()
    )


def test_clustering_raises_if_not_converged(spark):
    rows = [(n, 5, 1, 3.0**n, "At Risk") for n in range(30)]
    segments_df = make_dataframe(
        spark,
        rows,
        "customer_id long, recency long, frequency long, monetary double, segment string",
    )
    with pytest.raises(RuntimeError, match="not settled"):
        clustering.cluster_customers(segments_df, max_passes=1)


@pytest.mark.parametrize(
    "first_day", [datetime(2024, 6, 20), datetime(2024, 7, 5), datetime(2024, 9, 1)]
)
def test_lapse_predictions_stay_accurate_with_short_history(
    spark, large_sample, first_day
):
    fact_pdf = sql_frame("fact", large_sample)[
        ["customer_id", "transaction_date"]
    ].dropna()
    fact_pdf = fact_pdf[fact_pdf.transaction_date >= first_day]
    sales_df = make_dataframe(
        spark,
        fact_pdf.to_dict("records"),
        "customer_id long, transaction_date timestamp_ntz",
    )
    predictions_pdf = (
        lapse.predict_lapse(sales_df, AUTUMN.date())
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    recency = (
        AUTUMN
        - fact_pdf[fact_pdf.transaction_date < AUTUMN]
        .groupby("customer_id")
        .transaction_date.max()
    )
    baseline_auc = roc_auc(
        pd.Series(recency.to_numpy(), predictions_pdf.index), predictions_pdf.lapsed
    )
    assert (
        len(predictions_pdf) >= 1000
        and roc_auc(predictions_pdf.lapse_probability, predictions_pdf.lapsed)
        >= baseline_auc - 0.03
    )
    assert (
        (predictions_pdf.lapse_probability - predictions_pdf.lapsed) ** 2
    ).mean() < predictions_pdf.lapsed.var(ddof=0)


def test_frequent_buyers_have_lower_lapse_risk_without_positive_training_labels(spark):
    rows = [
        (interval, AUTUMN - timedelta(days=days_ago))
        for interval in (1, 3)
        for days_ago in range(1, 11, interval)
    ]
    sales_df = make_dataframe(
        spark, rows, "customer_id long, transaction_date timestamp_ntz"
    )
    daily_buyer, occasional_buyer = sorted(
        lapse.predict_lapse(sales_df, AUTUMN.date()).collect()
    )
    assert 0 < daily_buyer.lapse_probability < occasional_buyer.lapse_probability < 1


def test_lapse_predictions_rank_well_and_are_calibrated(spark, small_sample):
    predictions_pdf = (
        predictions.predict_customer_lapse(spark, small_sample)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    fact_pdf = sql_frame("fact", small_sample)
    last_purchase = (
        fact_pdf[fact_pdf.transaction_date < AUTUMN]
        .groupby("customer_id")
        .transaction_date.max()
    )
    retained_ids = fact_pdf.customer_id[
        fact_pdf.transaction_date.between(AUTUMN, AUTUMN + timedelta(days=90), "left")
    ]
    assert list(predictions_pdf.index) == list(last_purchase.index) and list(
        predictions_pdf.lapsed
    ) == list(~last_purchase.index.isin(retained_ids))
    recency = pd.Series((AUTUMN - last_purchase).to_numpy(), predictions_pdf.index)
    assert predictions_pdf.lapse_probability.between(0, 1).all()
    assert roc_auc(
        predictions_pdf.lapse_probability, predictions_pdf.lapsed
    ) >= roc_auc(recency, predictions_pdf.lapsed)
    assert (
        (predictions_pdf.lapse_probability - predictions_pdf.lapsed) ** 2
    ).mean() < 0.8 * predictions_pdf.lapsed.var(ddof=0)


def test_forecast_beats_recent_weekday_mean_baseline(spark, large_sample):
    forecast_rows = predictions.forecast_category_revenue(spark, large_sample).collect()
    fact_pdf = sql_frame("fact", large_sample)
    daily_revenue = (
        fact_pdf.groupby(
            ["category", fact_pdf.transaction_date.dt.date]
        ).added_cents.sum()
        / 100
    ).to_dict()
    recent_days = [
        DECEMBER.date() - timedelta(days=days_ago) for days_ago in range(1, 57)
    ]

    def predict_baseline(row) -> float:
        same_weekdays = [
            day for day in recent_days if day.weekday() == row.sale_date.weekday()
        ]
        return np.mean(
            [daily_revenue.get((row.category, day), 0) for day in same_weekdays]
        )

    assert len({row[:2] for row in forecast_rows}) == 112
    assert [row.actual for row in forecast_rows] == [
        daily_revenue.get(row[:2], 0) for row in forecast_rows
    ]
    assert sum(abs(row.forecast - row.actual) for row in forecast_rows) <= sum(
        abs(predict_baseline(row) - row.actual) for row in forecast_rows
    )


@pytest.mark.parametrize(("history", "season"), [(900, 1.5), (385, 1.0), (21, 1.0)])
def test_forecast_is_exact_for_periodic_revenue_with_zero_on_mondays(
    spark, history, season
):
    def simulate_revenue(day: datetime) -> float:
        in_season = (day - DECEMBER).days % forecast.YEAR_DAYS < 28
        return 100.0 * day.weekday() * (season if in_season else 1)

    days = [
        DECEMBER + timedelta(days=offset) for offset in {-418, *range(-history, 28)}
    ]
    rows = [("Toys", day, simulate_revenue(day)) for day in days]
    fact_df = make_dataframe(
        spark, rows, "category string, transaction_date timestamp_ntz, revenue double"
    )
    forecast_rows = forecast.forecast_revenue(
        fact_df, DECEMBER.date(), categories=["Toys", "Unsold"]
    ).collect()
    assert len(forecast_rows) == 56 and [
        row.forecast for row in forecast_rows
    ] == pytest.approx([row.actual for row in forecast_rows])


def test_oldest_of_five_years_affects_forecast(spark):
    def get_first_forecast(seasonal_factors: list[float]) -> float:
        """Return the first forecast value, given each past year's factor for the forecast weeks, most recent first."""
        rows = [
            (
                "Toys",
                DECEMBER - timedelta(days=days_ago),
                100.0
                * (
                    seasonal_factors[(days_ago - 1) // 364]
                    if -days_ago % 364 < 28
                    else 1
                ),
            )
            for days_ago in range(
                1, len(seasonal_factors) * 364 + forecast.LEVEL_DAYS + 1
            )
        ]
        fact_df = make_dataframe(
            spark,
            rows,
            "category string, transaction_date timestamp_ntz, revenue double",
        )
        return (
            forecast.forecast_revenue(fact_df, DECEMBER.date(), categories=["Toys"])
            .first()
            .forecast
        )

    assert [
        get_first_forecast([1.0, 1.0, 1.5, 1.5, oldest_factor])
        for oldest_factor in (1.1, 1.4)
    ] == pytest.approx([110, 140])


def test_category_inference_is_accurate_on_held_out_names(spark, large_sample):
    predictions_pdf = (
        predictions.infer_missing_categories(spark, large_sample)
        .toPandas()
        .set_index("product_name")
    )
    fact_pdf = sql_frame("fact", large_sample)
    is_standard = fact_pdf.category.isin(STANDARD_CATEGORIES)
    category_counts = (
        fact_pdf[is_standard]
        .groupby(["product_name", "category"])
        .size()
        .unstack(fill_value=0)
    )
    assert (
        predictions_pdf.known_category.dropna().to_dict()
        == category_counts.idxmax(axis=1).to_dict()
    )
    assert (
        predictions_pdf.unmapped_rows.to_dict()
        == (~is_standard).groupby(fact_pdf.product_name).sum().to_dict()
    )
    holdout_pdf = predictions_pdf[predictions_pdf.held_out].dropna()
    assert (
        predictions_pdf.predicted_category.isin(STANDARD_CATEGORIES).all()
        and len(holdout_pdf) >= 100
    )
    assert (holdout_pdf.predicted_category == holdout_pdf.known_category).mean() >= 0.88


@pytest.mark.parametrize(
    ("sample", "gain"), [("small_sample", 1.0), ("large_sample", 1.1)]
)
def test_recommendations_exclude_past_purchases_and_beat_best_seller_hit_rate(
    spark, request, sample, gain
):
    input_dir = request.getfixturevalue(sample)
    recommendations_pdf = (
        predictions.recommend_products(spark, input_dir)
        .toPandas()
        .sort_values("position")
    )
    sales_pdf = sql_frame("fact", input_dir).dropna(
        subset=["customer_id", "product_id", "transaction_date"]
    )
    history_pdf = sales_pdf[sales_pdf.transaction_date < AUTUMN]
    past_purchases = history_pdf.groupby("customer_id").product_id.apply(set)
    future_purchases = (
        sales_pdf[sales_pdf.transaction_date >= AUTUMN]
        .groupby("customer_id")
        .product_id.apply(set)
    )
    popular_products = (
        history_pdf.groupby("product_id")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    best_sellers = {
        customer: set(islice((p for p in popular_products if p not in purchased), 5))
        for customer, purchased in past_purchases.items()
    }
    recommended = (
        recommendations_pdf.groupby("customer_id").product_id.apply(set).to_dict()
    )

    def count_hits(products_by_customer: dict) -> int:
        return sum(
            bool(products_by_customer.get(customer, set()) & purchased)
            for customer, purchased in future_purchases.items()
        )

    assert set(recommended) == set(past_purchases.index) and len(
        recommendations_pdf
    ) == 5 * len(recommended)
    assert all(
        len(recommended[customer] - purchased) == 5
        for customer, purchased in past_purchases.items()
    )
    assert recommendations_pdf.groupby(
        "customer_id"
    ).score.is_monotonic_decreasing.all()
    assert count_hits(recommended) >= gain * count_hits(best_sellers)


def test_recommends_remaining_products_when_nearly_all_are_purchased(spark):
    purchases = {1: range(2500), 2: [0], 3: [2500, 2501], 4: range(2502)}
    rows = [
        (customer, product, AUTUMN)
        for customer, products in purchases.items()
        for product in products
    ]
    history_df = make_dataframe(spark, rows, PURCHASES_SCHEMA)
    recommendations_pdf = recommendations.recommend(
        history_df, DECEMBER.date()
    ).toPandas()
    recommended = (
        recommendations_pdf.groupby("customer_id").product_id.apply(set).to_dict()
    )
    assert (
        recommended[1] == {2500, 2501}
        and len(recommended[2]) == len(recommended[3]) == 5
        and 4 not in recommended
    )


def test_recommendations_match_exact_top_k_for_any_history_length_and_partitioning(
    spark,
):
    rng = random.Random(1)
    purchases = {
        customer: {0, 1, *(customer % 26 * 200 + rng.randrange(12) for _ in range(6))}
        for customer in range(1, 200)
    }
    purchases[0] = set(range(5000))
    history_df = make_dataframe(
        spark,
        [
            (customer, product, AUTUMN)
            for customer, purchased in purchases.items()
            for product in purchased
        ],
        PURCHASES_SCHEMA,
    )
    clusters_df = recommendations.cluster_products(
        recommendations.get_purchased_products(history_df.coalesce(1), DECEMBER.date())
    )
    cluster_by_product = dict(clusters_df.select("product_id", "group").collect())
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    cluster_totals = Counter(map(cluster_by_product.get, buyer_counts.elements()))
    prior = recommendations.PRIOR_WEIGHT / buyer_counts.total()

    def get_top_products(purchased: set[int]) -> list[int]:
        cluster_counts = Counter(map(cluster_by_product.get, purchased))
        scores = {
            candidate: buyer_counts[candidate]
            * (
                cluster_counts[cluster_by_product[candidate]]
                / cluster_totals[cluster_by_product[candidate]]
                + prior
            )
            for candidate in buyer_counts.keys() - purchased
        }
        return sorted(scores, key=lambda product: (-scores[product], product))[:5]

    with changed_settings(spark, LARGE_DATA_CONF):
        actual = recommendations.recommend(
            history_df.repartition(7), DECEMBER.date()
        ).collect()
    expected = [
        (customer, *ranked_product)
        for customer, purchased in purchases.items()
        for ranked_product in enumerate(get_top_products(purchased), start=1)
    ]
    assert len(cluster_totals) < len(buyer_counts) and sorted(
        row[:3] for row in actual
    ) == sorted(expected)


@pytest.mark.parametrize(
    "model", [lapse.predict_lapse, forecast.forecast_revenue, recommendations.recommend]
)
def test_future_sales_do_not_leak_into_predictions(spark, small_sample, model):
    columns = ("customer_id", "product_id", "category", "transaction_date", "revenue")
    fact_df = materialize(load_fact(spark, small_sample, *columns))
    history_df = fact_df.where(
        F.col("transaction_date") < midnight_literal(AUTUMN.date())
    )
    assert_tables_equal(
        *(
            model(sales_df, AUTUMN.date()).drop("lapsed", "actual").toArrow()
            for sales_df in (fact_df, history_df)
        )
    )
