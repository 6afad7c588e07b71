"""Report the rows dropped during cleaning. Each row is attributed to the first step that would drop it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import alias_columns, explode_structs, make_struct
from tillbook.functions.money import total
from tillbook.operators.cleaning import (
    violates_rule,
    has_invalid_discount,
    has_positive_quantity,
    has_status,
    has_valid_discount,
)
from tillbook.operators.feeds import deduplicate_with_counts
from tillbook.operators.shaping import repeat_rows

CLEANING_STEPS = ("payment_status", "duplicate", "quantity", "discount")
RULE_COLUMNS = ("payment_status", "quantity", "discount")
QUARANTINE_COLUMNS = (
    "source",
    "transaction_id",
    "customer_id",
    "product_id",
    *RULE_COLUMNS,
)


def _dropped_counts_by_step() -> dict[str, Column]:
    """Return expressions for how many of a deduplicated row's `copies` each step drops."""
    copies, is_paid = F.col("copies"), has_status()
    return {
        "payment_status": F.when(violates_rule(is_paid), copies),
        "duplicate": F.when(is_paid, copies - 1),
        "quantity": F.when(is_paid & violates_rule(has_positive_quantity()), 1),
        "discount": F.when(
            is_paid & has_positive_quantity() & violates_rule(has_valid_discount()), 1
        ),
    }


def funnel_aggregates() -> dict[str, Column]:
    """Return the funnel aggregates for `deduplicate_with_counts` output that includes `RULE_COLUMNS`.

    The aggregates are additive, so they can be computed per group and then summed.
    """
    dropped_counts = _dropped_counts_by_step()
    counts = {
        "raw_rows": F.col("copies"),
        "invalid": F.when(has_invalid_discount(), dropped_counts["discount"]),
        **dropped_counts,
    }
    return {name: total(row_count) for name, row_count in counts.items()}


def funnel_from_counts(counts: DataFrame) -> DataFrame:
    """Sum the results of `funnel_aggregates` and reshape them to one row per cleaning step."""
    totals = counts.agg(
        *(total(name).alias(name) for name in ("raw_rows", "invalid", *CLEANING_STEPS))
    )
    step_structs, rows_in = [], F.col("raw_rows")
    for step_number, step in enumerate(CLEANING_STEPS, start=1):
        rows_remaining = rows_in - F.col(step)
        step_structs.append(
            make_struct(
                step_no=F.lit(step_number),
                step=F.lit(step),
                rows_in=rows_in,
                rows_dropped=step,
                rows_left=rows_remaining,
                out_of_range="invalid" if step == "discount" else F.lit(None),
            )
        )
        rows_in = rows_remaining
    return totals.select(explode_structs(step_structs))


def cleaning_funnel(raw_df: DataFrame) -> DataFrame:
    """Count the input, dropped and remaining rows for each cleaning step in a single pass.

    `out_of_range` counts the rows dropped by the discount step whose discount is not missing.
    """
    return funnel_from_counts(
        deduplicate_with_counts(raw_df, keep=RULE_COLUMNS).agg(
            *alias_columns(funnel_aggregates())
        )
    )


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return every dropped row with its `reason` and enough columns to trace it, excluding contact details."""
    reasons = explode_structs(
        make_struct(reason=F.lit(step), dropped=row_count)
        for step, row_count in _dropped_counts_by_step().items()
    )
    rejections = deduplicate_with_counts(raw_df, keep=QUARANTINE_COLUMNS).select(
        *QUARANTINE_COLUMNS, reasons
    )
    return repeat_rows(rejections, "dropped").select(*QUARANTINE_COLUMNS, "reason")
