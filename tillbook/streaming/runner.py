"""Helpers for running streaming queries and splitting backlogs into batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.storage import join_path, short_lived_stages


def run_stream(
    stream: DataFrame,
    root: str,
    name: str,
    apply_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call `apply_batch` with each micro-batch and its ID, resuming from the checkpoint under `root`.

    The query stops after processing all available data, unless `trigger_interval` is set (e.g. `5 minutes`).
    On restart, Spark replays the last uncommitted batch with the same rows and batch ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_stages():
            apply_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    query = writer.option(
        "checkpointLocation", join_path(root, "checkpoints", name)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def split_by_time(
    arrivals: DataFrame, num_batches: int, time_column: str = "received_at"
) -> list[DataFrame]:
    """Split a backlog of arrivals into `num_batches` batches covering equal intervals of `time_column`, oldest first."""
    min_time, max_time = arrivals.agg(F.min(time_column), F.max(time_column)).first()
    if min_time is None:
        return []
    timestamp = F.col(time_column)
    starts = [
        F.lit(str(min_time + (max_time - min_time) * index / num_batches)).cast(
            "timestamp_ntz"
        )
        for index in range(num_batches)
    ]
    earlier_batches = [
        arrivals.filter((timestamp >= start) & (timestamp < end))
        for start, end in zip(starts, starts[1:])
    ]
    return [*earlier_batches, arrivals.filter(timestamp >= starts[-1])]
