"""Exact quantile scoring for tables of any size.

Rows are scored by comparing them with a few broadcast cut points, so the scored rows are never shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column, count_true, make_struct
from tillbook.operators.joins import with_broadcast_aggregate
from tillbook.operators.ordering import with_row_number


def count_cuts_below(value: ColumnOrName, cuts: ColumnOrName, num_cuts: int) -> Column:
    """Count how many of the `num_cuts` elements of `cuts` are strictly less than `value`. Null if `value` is null."""
    return count_true(
        F.get(cuts, index) < as_column(value) for index in range(num_cuts)
    )


def with_quantile_score(
    df: DataFrame,
    value_column: str,
    labels: Sequence[int] = (4, 3, 2, 1),
    name: str = "score",
    by: Sequence[str] = (),
) -> DataFrame:
    """Bin a column at its exact, linearly interpolated quantiles and add each row's bin label.

    Bins are right-closed, so equal values get the same score and duplicate quantiles leave a label unused.
    Quantiles come from a histogram of distinct values, so use this for low-cardinality columns such as day counts.
    """
    quantiles = [index / len(labels) for index in range(1, len(labels))]
    with_cuts = with_broadcast_aggregate(
        df, "_cuts", F.percentile(value_column, quantiles), by
    )
    return with_cuts.withColumn(
        name,
        F.get(
            F.lit(list(labels)), count_cuts_below(value_column, "_cuts", len(quantiles))
        ),
    ).drop("_cuts")


def with_rank_quantile_scores(
    df: DataFrame,
    score_columns: Mapping[str, str],
    tiebreaker: str,
    q: int = 4,
    by: Sequence[str] = (),
) -> DataFrame:
    """Score rows 1 to `q` by rank quantile. `score_columns` maps each output column to a non-null numeric column.

    Rows are ranked by value and then by the unique `tiebreaker`, so equal values may get different scores.
    Ranks are binned the same way as values, which differs from `ntile`: six rows score 1, 1, 2, 3, 4, 4.
    A single sort of a narrow projection finds the upper boundary of each bin for all columns at once.
    """
    unpivoted = df.unpivot(
        [*by, tiebreaker], list(score_columns.values()), "_column", "_value"
    )
    ranked = with_row_number(
        unpivoted,
        ["_value", tiebreaker],
        "_rank",
        by=[*by, "_column"],
        count_as="_count",
    )
    boundary_ranks = [
        F.expr(f"{index} * (_count - 1) div {q} + 1") for index in range(1, q)
    ]

    def build_cuts(column: str) -> Column:
        sort_key = make_struct(
            value=F.col("_value").cast(df.schema[column].dataType), tie=tiebreaker
        )
        column_key = F.when(F.col("_column") == column, sort_key)
        return F.array(
            *(
                F.max(F.when(F.col("_rank") == rank, column_key))
                for rank in boundary_ranks
            )
        )

    all_cuts = make_struct(
        **{name: build_cuts(column) for name, column in score_columns.items()}
    )
    with_cuts = with_broadcast_aggregate(
        df,
        "_cuts",
        all_cuts,
        by,
        over=ranked.filter(F.col("_rank").isin(*boundary_ranks)),
    )
    return with_cuts.withColumns(
        {
            name: 1
            + count_cuts_below(
                make_struct(value=column, tie=tiebreaker), F.col("_cuts")[name], q - 1
            )
            for name, column in score_columns.items()
        }
    ).drop("_cuts")
