"""Detect and repair datetime cells whose day and month were swapped.

A spreadsheet that parses `01-05-2023` as the first of May converts the text to the wrong datetime. This
only affects the first twelve days of a month, and never serial numbers or values that remained text.

Source systems assign transaction ids chronologically, so the unambiguous dates show which ids belong to
the first twelve days of each month. A cell is corrected when its id is in the range of the swapped month
and not of the recorded one. If ids are unordered, every id matches every month and nothing changes.
A cell without an id is corrected only if its recorded month has no unambiguously dated transactions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import (
    ColumnOrName,
    alias_columns,
    explode_structs,
    make_struct,
)
from tillbook.functions.dates import normalize_date, swap_day_and_month
from tillbook.functions.money import total
from tillbook.operators.cleaning import sales_fact
from tillbook.operators.feeds import normalize_missing_values
from tillbook.operators.ordering import sort_by_period
from tillbook.operators.shaping import aggregate_by
from tillbook.storage import materialize

# Minimum number of unambiguously dated sales needed to estimate a source's id range for a month.
MIN_REFERENCE_ROWS = 5


def _month_number(timestamp: ColumnOrName) -> Column:
    return F.year(timestamp) * 12 + F.month(timestamp)


def _numeric_id() -> Column:
    """Cast the transaction id to a number; non-numeric ids imply no time order and become null."""
    return F.col("transaction_id").try_cast("double")


def _monthly_id_ranges(unambiguous: DataFrame) -> DataFrame:
    """Return one row per month with transactions, holding each source's widened id range for the first twelve days.

    The range uses Tukey's fences around the quartiles, which are robust to outlier ids and invalid dates.
    """
    parsed = unambiguous.withColumn("sold_at", normalize_date("transaction_date"))
    early_month_id = F.when(F.day("sold_at") <= 12, _numeric_id())
    id_stats = aggregate_by(
        parsed.withColumn("month", _month_number("sold_at")),
        ["source", "month"],
        quartiles=F.percentile_approx(early_month_id, [0.25, 0.75], 1000),
        witnesses=F.count(early_month_id),
    )
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    fences = make_struct(
        source="source", low=q1 - 1.5 * (q3 - q1), high=q3 + 1.5 * (q3 - q1)
    )
    reliable_range = F.when(F.col("witnesses") >= MIN_REFERENCE_ROWS, fences)
    return id_stats.groupBy("month").agg(F.collect_list(reliable_range).alias("ranges"))


def _id_in_ranges(ranges_column: str) -> Column:
    """True if the id is in any source's range, since sales copied from another source keep their original ids."""
    in_range = F.exists(
        ranges_column,
        lambda id_range: _numeric_id().between(id_range["low"], id_range["high"]),
    )
    return F.coalesce(in_range, F.lit(False))


def _swap_day_and_month() -> Column:
    """Return the transaction date with day and month swapped, or null if the cell cannot be swapped."""
    cell = F.col("transaction_date")
    return F.when(
        F.isnull(cell["num"]) & F.isnull(cell["text"]), swap_day_and_month(cell["ts"])
    )


def _with_swap_evidence(df: DataFrame, raw: DataFrame) -> DataFrame:
    """Add the `evidence` that a row's date is swapped, based on the unambiguous dates in `raw`; null if there is none."""
    # Small enough to broadcast: one row per calendar month.
    id_ranges = F.broadcast(
        materialize(_monthly_id_ranges(raw.filter(F.isnull(_swap_day_and_month()))))
    )
    joined = df
    for ranges_column, timestamp in {
        "_recorded": F.col("transaction_date.ts"),
        "_swapped": _swap_day_and_month(),
    }.items():
        keyed = joined.withColumn("_month", _month_number(timestamp))
        joined = keyed.join(
            id_ranges.toDF("_month", ranges_column), "_month", "left"
        ).drop("_month")

    is_empty_month = F.isnull("_recorded")
    has_source_range = F.array_contains("_recorded.source", F.col("source"))
    evidence = F.when(
        _id_in_ranges("_swapped")
        & ~_id_in_ranges("_recorded")
        & (is_empty_month | has_source_range),
        "id_sequence",
    )
    evidence = evidence.when(
        F.isnull("transaction_id") & is_empty_month & F.isnotnull("_swapped"),
        "month_without_trade",
    )
    return joined.select(*df.columns, evidence.alias("evidence"))


def find_swapped_dates(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `repair_swapped_dates` changes, with both dates and the evidence."""
    raw = normalize_missing_values(raw)
    swapped = _with_swap_evidence(
        raw.filter(F.isnotnull(_swap_day_and_month())), raw
    ).filter(F.isnotnull("evidence"))
    dates = alias_columns(
        {"recorded_date": "transaction_date.ts", "repaired_date": _swap_day_and_month()}
    )
    return swapped.select(
        "source", "transaction_id", "customer_id", "product_id", *dates, "evidence"
    )


def repair_swapped_dates(raw: DataFrame) -> DataFrame:
    """Return all raw rows with swapped dates corrected, ready for cleaning."""
    raw = normalize_missing_values(raw)
    cell = F.col("transaction_date")
    corrected = F.when(
        F.isnotnull("evidence"), cell.withField("ts", _swap_day_and_month())
    ).otherwise(cell)
    return (
        _with_swap_evidence(raw, raw)
        .withColumn("transaction_date", corrected)
        .drop("evidence")
    )


def monthly_repair_impact(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Compare monthly fact row counts and revenue before and after date repair."""
    raw = normalize_missing_values(raw)
    fact = sales_fact(
        _with_swap_evidence(raw, raw),
        products,
        ["year", "month", "transaction_date", "evidence", "revenue"],
    )
    repaired_month = F.when(
        F.isnotnull("evidence"), F.day("transaction_date")
    ).otherwise(F.col("month"))
    measures = {"rows": F.count("*"), "revenue": total("revenue")}
    month_pair_totals = aggregate_by(
        fact.withColumn("true_month", repaired_month),
        ["year", "month", "true_month"],
        **measures,
    )

    month_columns = {"recorded": "month", "repaired": "true_month"}
    months = explode_structs(
        make_struct(reading=F.lit(version), month=column)
        for version, column in month_columns.items()
    )
    totals = {
        f"{version}_{measure}": total(
            F.when(F.col("reading") == version, F.col(measure))
        )
        for version in month_columns
        for measure in measures
    }
    return sort_by_period(
        month_pair_totals.select("year", months, *measures)
        .groupBy("year", "month")
        .agg(*alias_columns(totals))
    )
