"""Revenue calculations, aggregations and display formatting."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.schemas import MONEY

CURRENCY_SYMBOL = "₹"

_CENTS_LIMIT = 10.0**MONEY.precision


def round_scaled(value: ColumnOrName, digits: int) -> Column:
    """Scale a double, round half to even and scale back, so 0.125 becomes 0.12 and 1.015 becomes 1.01.

    Spark's `round` and `bround` use the double's decimal string representation, so their results can differ.
    """
    scale = 10**digits
    return F.rint(as_column(value) * scale) / scale


def net_revenue(
    price: ColumnOrName, quantity: ColumnOrName, discount: ColumnOrName
) -> Column:
    """Compute revenue after discount as an exact decimal, rounded to cents as in `round_scaled`.

    Returns null if any input is null, or if the amount is not finite or overflows the `MONEY` type.
    """
    cents = F.rint(
        as_column(price) * as_column(quantity) * (1 - as_column(discount)) * 100
    )
    return F.when(
        F.abs(cents) < _CENTS_LIMIT, (cents.cast("long") * F.expr("0.01BD")).cast(MONEY)
    )


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def exact_mean(value: ColumnOrName) -> Column:
    """Compute the unrounded mean of a decimal or integer column from its exact sum."""
    return safe_divide(F.sum(value), F.count(value))


def percent_change(
    current: ColumnOrName, previous: ColumnOrName, digits: int | None = 2
) -> Column:
    """Return the percent change from `previous`, or null if it is null or 0. `digits=None` disables rounding."""
    current = as_column(current).cast("double")
    previous = as_column(previous).cast("double")
    change = F.try_divide(current - previous, previous) * 100
    return change if digits is None else round_scaled(change, digits)


def format_kpi(
    value: ColumnOrName, kind: Literal["money", "count", "percent"]
) -> Column:
    """Format a KPI for display, such as `₹1,234.50`, `12,345` or, for the fraction 0.125, `12.5%`."""
    if kind == "money":
        return F.concat(F.lit(CURRENCY_SYMBOL), F.format_number(value, 2))
    if kind == "count":
        return F.format_number(value, 0)
    if kind == "percent":
        return F.concat(F.format_number(as_column(value) * 100, 1), F.lit("%"))
    raise ValueError(f"unknown kind of figure: {kind!r}")
