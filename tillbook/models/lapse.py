"""Customer lapse (churn) prediction.

The model is a logistic regression on each customer's purchase history. It is trained on a snapshot taken one
horizon before the cutoff, so all labels are known by the cutoff. If the history is too short for that, its second
half is used as the label window, and the odds of a purchase are assumed to scale linearly with the horizon.
"""

from datetime import date, timedelta
from math import ceil

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import make_struct
from tillbook.operators.shaping import aggregate_by
from tillbook.storage import materialize_next_stage, materialize

# Lookback windows for the purchase count features.
LOOKBACK_DAYS = (30, 90, 365)
# Keeps the coefficients finite when a small training set is perfectly separable.
L2_PENALTY = 1e-3


def _features_and_label_at(cutoff: date, horizon_days: int) -> Column:
    """Aggregate a customer's purchase days into `features` as of the cutoff and a label; null for new customers."""
    days_ago = F.datediff(F.lit(cutoff), "day")
    past_days_ago = F.when(days_ago > 0, days_ago)
    recency = F.min(past_days_ago)
    tenure = F.max(past_days_ago)
    visits = F.count(past_days_ago)
    recent_visits = [
        F.count_if(past_days_ago <= lookback) for lookback in LOOKBACK_DAYS
    ]
    missed_visits = recency * visits / tenure
    features = [
        F.log1p(value)
        for value in (recency, tenure, visits, missed_visits, *recent_visits)
    ] + [F.sqrt(recency)]
    lapsed = F.count_if(days_ago.between(1 - horizon_days, 0)) == 0
    return F.when(
        visits > 0,
        make_struct(features=F.array(*features), visits=visits, lapsed=lapsed),
    )


def _fit_log_odds(examples: DataFrame) -> Column | None:
    """Fit the model and return the lapse log odds as an expression on `features`; None unless both classes occur."""
    total_count, lapsed_count = examples.agg(F.count("*"), F.count_if("lapsed")).first()
    if lapsed_count in (0, total_count):
        return None
    training_set = examples.select(
        array_to_vector(F.col("features")).alias("features"),
        F.expr("double(lapsed) AS label"),
    )
    # With so few features, this solver needs a tenth of the iterations of `LogisticRegression`.
    model = GeneralizedLinearRegression(family="binomial", regParam=L2_PENALTY).fit(
        training_set
    )
    terms = (
        F.get("features", index) * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))


def _history_span_days(purchase_days: DataFrame, cutoff: date) -> float:
    """Estimate the history length as the 90th percentile of customer tenure, which is robust to a few bad dates."""
    tenures = purchase_days.groupBy("customer_id").agg(
        F.datediff(F.lit(cutoff), F.min("day")).alias("tenure")
    )
    return (
        tenures.filter(F.col("tenure") > 0).agg(F.percentile("tenure", 0.9)).first()[0]
        or 1.0
    )


def predict_lapse(sales: DataFrame, cutoff: date, horizon_days: int = 90) -> DataFrame:
    """Return the probability of no purchase within the horizon, and the outcome, per customer known at the cutoff.

    If the training set has only one class, falls back to an estimate from the customer's own purchase rate.
    Sales on or after the cutoff are used only for the `lapsed` label.
    """
    purchase_days = materialize(
        aggregate_by(
            sales.withColumn("day", F.to_date("transaction_date")),
            ["customer_id", "day"],
        )
    )
    history_days = _history_span_days(purchase_days, cutoff)
    training_horizon = min(horizon_days, ceil(history_days / 2))
    aggregates = (
        _features_and_label_at(
            cutoff - timedelta(days=training_horizon), training_horizon
        ).alias("rehearsal"),
        _features_and_label_at(cutoff, horizon_days).alias("current"),
    )
    snapshots = materialize_next_stage(
        purchase_days,
        lambda df: df.groupBy("customer_id")
        .agg(*aggregates)
        .filter(F.isnotnull("current")),
    )
    log_odds = _fit_log_odds(
        snapshots.filter(F.isnotnull("rehearsal")).select("rehearsal.*")
    )
    if log_odds is None:
        probability = F.pow(
            F.lit(history_days / (history_days + horizon_days)), "visits"
        )
    else:
        probability = 1 / (1 + F.exp(-log_odds) * (horizon_days / training_horizon))
    customers = snapshots.select("customer_id", "current.*")
    return customers.select(
        "customer_id", probability.alias("lapse_probability"), "lapsed"
    )
