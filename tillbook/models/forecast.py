"""Daily revenue forecasting with a multiplicative model of four factors.

* Weekday baseline: typical total revenue across categories for that day of the week, over the last year.
* Level: revenue in the last eight weeks relative to the weekday baseline.
* Category share: the category's share of a typical day's revenue, over the last year.
* Seasonality: the forecast weeks relative to the eight weeks before them, across all prior years.

Each factor pools far more observations than, say, one category's last eight Mondays. Each uses medians,
so outliers such as promotions or mistyped prices do not distort the forecast.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.functions.text import STANDARD_CATEGORIES
from tillbook.operators.reports import revenue_by
from tillbook.operators.shaping import labels

LEVEL_DAYS = 56
# Exactly 52 weeks, so that year-over-year comparisons align on the weekday.
YEAR_DAYS = 364
# A prior year contributes to seasonality only if at least this fraction of the compared days have sales.
MIN_TRADING_SHARE = 0.9
# Limits how far an anomalous year can scale the forecast up or down.
MAX_SEASONAL_FACTOR = 2.0


def _build_daily_series(
    fact: DataFrame, start: date, days: int, categories: Sequence[str]
) -> DataFrame:
    """Build zero-filled daily `actual` revenue per category for every year with sales, by `offset` from `start`."""
    daily = revenue_by(
        fact.withColumn("offset", F.datediff("transaction_date", F.lit(start))),
        "category",
        "offset",
    )
    revenue_by_offset = F.map_from_entries(
        F.collect_list(F.struct("offset", F.col("revenue").cast("double")))
    )
    histories = daily.groupBy("category").agg(revenue_by_offset.alias("revenue"))
    years_with_sales = F.transform(
        F.map_keys("revenue"), lambda offset: F.floor((offset + LEVEL_DAYS) / YEAR_DAYS)
    )
    years = F.array_union(
        F.flatten(F.collect_list(years_with_sales).over(Window.partitionBy())),
        F.lit([-1, 0]),
    )
    year_start = F.col("year").cast("int") * YEAR_DAYS - LEVEL_DAYS
    return (
        labels(fact.sparkSession, "category", categories)
        .join(histories, "category", "left")
        .coalesce(1)
        .withColumn("years", years)
        .withColumn("year", F.explode("years"))
        .withColumn(
            "offset", F.explode(F.sequence(year_start, year_start + (YEAR_DAYS - 1)))
        )
        .filter(F.col("offset") < days)
        .selectExpr("category", "offset", "zeroifnull(revenue[offset]) AS actual")
    )


def _historical_median(
    value: ColumnOrName, condition: Column, *partition_by: ColumnOrName
) -> Column:
    is_included = condition & (F.col("offset") < 0)
    return F.percentile(F.when(is_included, as_column(value)), 0.5).over(
        Window.partitionBy(*partition_by)
    )


def forecast_revenue(
    fact: DataFrame,
    start: date,
    days: int = 28,
    categories: Sequence[str] = STANDARD_CATEGORIES,
) -> DataFrame:
    """Return daily `forecast` and `actual` revenue per category for `days` days from `start`.

    The model is fitted only on sales before `start`, pre-aggregated to one row per category and day.
    """
    if not 0 < days <= YEAR_DAYS - LEVEL_DAYS:
        raise ValueError(f"a forecast covers 1 to {YEAR_DAYS - LEVEL_DAYS} days")
    offset = F.col("offset")
    # Each model year starts with the weeks used to estimate the level, followed by the forecast weeks.
    day_in_year = F.pmod(offset + LEVEL_DAYS, F.lit(YEAR_DAYS)) - LEVEL_DAYS
    in_level_period = day_in_year < 0
    in_forecast_period = day_in_year.between(0, days - 1)
    year_window = Window.partitionBy(offset - day_in_year)
    week_window = Window.partitionBy(F.floor(offset / 7))
    trading_share = F.avg(
        F.when(
            in_level_period | in_forecast_period, (F.col("relative") > 0).cast("int")
        )
    ).over(year_window)
    in_last_year = F.col("last_year")
    in_full_year = F.col("full_year")

    series = (
        _build_daily_series(fact, start, days, categories)
        .withColumn("total", F.sum("actual").over(Window.partitionBy(offset)))
        .withColumn(
            "last_year", (offset >= -YEAR_DAYS) & (F.max("total").over(week_window) > 0)
        )
        .withColumn(
            "weekday",
            _historical_median("total", in_last_year, F.pmod(offset, F.lit(7))),
        )
        .withColumn("relative", F.try_divide("total", "weekday"))
        .withColumn(
            "full_year", (offset < -LEVEL_DAYS) & (trading_share >= MIN_TRADING_SHARE)
        )
    )
    level = _historical_median("relative", in_last_year & (offset >= -LEVEL_DAYS))
    category_ratio = _historical_median(
        F.try_divide("actual", "weekday"), in_last_year, "category"
    )
    share = F.try_divide(category_ratio, _historical_median("relative", in_last_year))
    seasonality = F.try_divide(
        *(
            _historical_median("relative", in_full_year & in_period)
            for in_period in (in_forecast_period, in_level_period)
        )
    )
    seasonality = F.least(
        F.greatest(F.coalesce(seasonality, F.lit(1.0)), F.lit(1 / MAX_SEASONAL_FACTOR)),
        F.lit(MAX_SEASONAL_FACTOR),
    )
    forecasts = series.withColumn(
        "forecast",
        F.greatest(F.col("weekday") * level * share * seasonality, F.lit(0.0)),
    )
    return forecasts.filter(offset >= 0).select(
        "category",
        F.date_add(F.lit(start), offset).alias("sale_date"),
        "forecast",
        "actual",
    )
