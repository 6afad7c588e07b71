"""Connected components of a graph whose edges (`links`) each point from a `high` id to a `low` id.

Edges are rewritten until every node points directly at the smallest id in its component, using the
alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations grows only with the logarithm of the longest path.
"""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import explode_structs, make_struct
from tillbook.operators.joins import lookup
from tillbook.storage import materialize_next_stage, materialize

# Each task compresses paths across this many Arrow batches at a time, a few million edges by default.
MAX_BATCHES_IN_MEMORY = 400

# Small partitions are coalesced up to this many edges, because a task can only compress paths within its partition.
EDGES_PER_TASK = 500_000


def make_path_compressor() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Return a `mapInArrow` function that points each node at the smallest id reachable through its task's edges.

    This needs no shuffle and saves iterations. The function is nested so it can run on executors without this package.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, MAX_BATCHES_IN_MEMORY)):
            endpoints = np.concatenate(
                [
                    np.asarray(batch[column])
                    for column in ("high", "low")
                    for batch in chunk
                ]
            )
            ids, node_idx = np.unique(endpoints, return_inverse=True)
            edges = node_idx.reshape(2, -1)
            roots = np.arange(len(ids))
            while np.any(roots[edges[0]] != roots[edges[1]]):
                np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
                while np.any(roots != roots[roots]):
                    roots = roots[roots]
            is_non_root = ids != ids[roots]
            yield pa.record_batch(
                {"high": ids[is_non_root], "low": ids[roots][is_non_root]},
                chunk[0].schema,
            )

    return compress_partition


def _compress_paths(links: DataFrame, edges_per_task: int) -> DataFrame:
    return links.coalesce(links.count() // edges_per_task + 1).mapInArrow(
        make_path_compressor(), links.schema
    )


def _min_neighbours(links: DataFrame, join_key: str) -> DataFrame:
    return links.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest lower neighbour of its `low` node, if there is one."""
    joined = lookup(links, _min_neighbours(links, "low"), ["low"])
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    joined = lookup(links, _min_neighbours(links, "high"), ["high"])
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in no other edge."""
    endpoints = links.select(
        explode_structs(
            [
                make_struct(id="high", points=F.lit(True)),
                make_struct(id="low", points=F.lit(False)),
            ]
        )
    )
    return (
        endpoints.groupBy("id")
        .agg((F.bool_or("points") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest id in its component.

    At most two versions of the edges are materialised at a time, regardless of the number of iterations.
    """
    links = materialize(links)
    while True:
        links = materialize_next_stage(
            links, lambda df: _compress_paths(df, edges_per_task)
        )
        if _has_converged(links):
            return links
        links = materialize_next_stage(
            materialize_next_stage(links, _large_star), _small_star
        )
