"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm (Cao and Wang, 2004).

The dimensions are split into m bands. Each band produces a list of partial scores per query, and a candidate's
score is the sum of its m partial scores.

1. The top k candidates of each list are fully scored. The k-th best score is a lower bound (`floor`) on the results.
2. A candidate that reaches this bound has a partial score of at least floor / m in some list. That threshold is
   applied to all lists, and the partial scores that meet it give upper and lower bounds on every candidate's score.
3. Exact scores are computed only for candidates whose upper bound reaches the k-th best lower bound.

The lists are computed in tiles, each pairing one block of queries with one block of candidates. A tile contains
all bands of its candidates, so it aggregates locally and emits at most k rows per query in either pass.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName
from tillbook.llm.arrays import list_lengths
from tillbook.operators.joins import is_broadcastable
from tillbook.operators.ordering import top_k_per_group
from tillbook.storage import materialize

BANDS = 2
QUERY_BLOCK, CANDIDATE_BLOCK = 2**14, 2**15

_SCORES_PER_BATCH = 2**19
_NO_SCORE = -(2**62)
_MAX_SCORE = 2**60

# Query row indices, candidate row indices and their scores.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Return null if any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < list_lengths(vectors)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


class _PartialScores:
    """Partial scores for a batch of queries against a block of candidates, with shape (bands, queries, candidates)."""

    def __init__(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        candidate_bands: np.ndarray,
        eligible: np.ndarray,
    ) -> None:
        self.queries = queries
        self.candidates = candidates
        self.eligible = eligible
        query_bands = (
            queries.reshape(len(queries), len(candidate_bands), -1)
            .swapaxes(0, 1)
            .astype(candidate_bands.dtype)
        )
        self.entries = (query_bands @ candidate_bands).astype(np.int64)

    def gather_heads(self, k: int) -> Entries:
        """Run phase 1: return the candidates in the top k of any band, with their exact scores."""
        depth = min(k, len(self.candidates))
        top_indices = np.argpartition(
            np.where(self.eligible, self.entries, _NO_SCORE), -depth
        )[..., -depth:]
        selected = np.zeros_like(self.eligible)
        np.put_along_axis(selected, np.concatenate(top_indices, axis=1), True, axis=1)
        return self._resolve(selected)

    def collect_and_resolve(self, k: int, min_scores: np.ndarray) -> Entries:
        """Run phases 2 and 3. A partial score below the threshold is bounded by its band's minimum and the threshold."""
        min_scores = min_scores[:, None]
        thresholds = -(-min_scores // len(self.entries))
        meets_threshold = self.entries >= thresholds
        upper_bounds = np.where(meets_threshold, self.entries, thresholds - 1).sum(
            axis=0
        )
        if len(self.candidates) >= k:
            lower_bounds = np.where(
                meets_threshold, self.entries, self.entries.min(axis=2, keepdims=True)
            ).sum(axis=0)
            min_scores = np.maximum(
                min_scores,
                np.partition(np.where(self.eligible, lower_bounds, _NO_SCORE), -k)[
                    :, [-k]
                ],
            )
        return self._resolve(upper_bounds >= min_scores)

    def _resolve(self, selected: np.ndarray) -> Entries:
        query_indices, candidate_indices = np.nonzero(selected & self.eligible)
        batches = np.array_split(
            np.arange(len(query_indices)),
            len(query_indices) * self.queries.shape[1] // _SCORES_PER_BATCH + 1,
        )
        scores = [
            np.vecdot(
                self.queries[query_indices[batch]],
                self.candidates[candidate_indices[batch]],
            )
            for batch in batches
        ]
        return query_indices, candidate_indices, np.concatenate(scores)


Phase = Callable[[pa.Table, _PartialScores], Entries]


@dataclass(frozen=True)
class _Tiling:
    """Defines how a search is partitioned into tiles and computes the top k within each tile."""

    k: int
    bands: int
    width: int
    arithmetic: type
    query_blocks: int
    candidate_blocks: int

    def _lists(
        self, queries: pa.Table, candidates: pa.Table
    ) -> Iterator[tuple[pa.Table, _PartialScores]]:
        matrix = _matrix(candidates["vector"], self.width)
        candidate_ids = candidates["vec_id"].to_numpy()
        candidate_bands = matrix.T.reshape(self.bands, -1, len(matrix)).astype(
            self.arithmetic, order="C"
        )
        batch_size = _SCORES_PER_BATCH // len(matrix) + 1
        for batch in (
            queries.slice(offset, batch_size)
            for offset in range(0, len(queries), batch_size)
        ):
            eligible = batch["vec_id"].to_numpy()[:, None] != candidate_ids
            yield batch, _PartialScores(
                _matrix(batch["vector"], self.width), matrix, candidate_bands, eligible
            )

    def best_of_tile(
        self, phase: Phase, queries: pa.Table, candidates: pa.Table
    ) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        for batch, partial_scores in (
            self._lists(queries, candidates) if len(candidates) else ()
        ):
            query_indices, candidate_indices, scores = phase(batch, partial_scores)
            candidate_ids = candidates["vec_id"].to_numpy()[candidate_indices]
            order = np.lexsort([candidate_ids, -scores, query_indices])
            top_k = order[
                np.arange(len(query_indices))
                - np.searchsorted(query_indices, query_indices)
                < self.k
            ]
            results.append(
                [
                    batch["vec_id"].to_numpy()[query_indices[top_k]],
                    candidate_ids[top_k],
                    scores[top_k],
                ]
            )
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )


def _plan_tiling(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bands: int,
    blocks: tuple[int, int],
) -> _Tiling:
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2), F.sqrt)
    aggregates = (
        F.count("*"),
        F.coalesce(F.max(F.size("vector")), F.lit(0)),
        F.coalesce(F.max(norm), F.lit(0.0)),
    )
    counts, widths, norms = zip(
        *(df.agg(*aggregates).first() for df in (queries, candidates))
    )
    score_bound = norms[0] * norms[1]
    if score_bound > _MAX_SCORE // bands:
        raise OverflowError(
            "the inner products of these vectors may not fit a 64-bit integer"
        )
    # Matrix multiplication is much faster in float64, and is exact as long as no sum exceeds 2^53.
    dtype = np.float64 if score_bound < 2**52 else np.int64
    query_blocks = counts[0] // blocks[0] + 1
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(counts[1] // blocks[1] + 1, 2 * parallelism // query_blocks)
    return _Tiling(
        k,
        bands,
        ceil(max(*widths, 1) / bands) * bands,
        dtype,
        query_blocks,
        candidate_blocks,
    )


def _top_k_entries(
    tiling: _Tiling, queries: DataFrame, candidates: DataFrame, phase: Phase
) -> DataFrame:
    """Run `phase` on every tile and return each query's top k entries, with their rank in `position`."""

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> GroupedData:
        assigned = df.withColumn(
            block_col, F.pmod(F.hash(*df.columns), F.lit(num_blocks))
        )
        replicated = assigned.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
        )
        tiles = replicated.repartition(
            num_blocks * num_other_blocks, "query_block", "candidate_block"
        )
        return tiles.groupBy("query_block", "candidate_block")

    query_axis = ("query_block", tiling.query_blocks)
    candidate_axis = ("candidate_block", tiling.candidate_blocks)
    tile_results = (
        group_by_tile(queries, *query_axis, *candidate_axis)
        .cogroup(group_by_tile(candidates, *candidate_axis, *query_axis))
        .applyInArrow(
            lambda query_rows, candidate_rows: tiling.best_of_tile(
                phase, query_rows, candidate_rows
            ),
            "query_id long, vec_id long, score long",
        )
    )
    return top_k_per_group(
        tile_results, tiling.k, [F.desc("score"), "vec_id"], ["query_id"]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return df.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bands: int = BANDS,
    blocks: tuple[int, int] = (QUERY_BLOCK, CANDIDATE_BLOCK),
) -> DataFrame:
    """Return up to `k` top candidates per query by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. A query never matches its own
    ID, and ties are broken by the smaller ID. Rows with a null ID, vector or component are dropped, and short vectors
    are zero-padded. Duplicate candidates can occupy several ranks; duplicate query IDs are deduplicated, keeping
    the smallest vector. If either input is empty, the result is empty.
    """
    if k < 1 or bands < 1:
        raise ValueError("k and bands must be at least 1")
    # A materialized row ID salts duplicate rows so that they do not all hash to the same tile.
    candidates = materialize(
        _filter_valid_vectors(candidates).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    tiling = _plan_tiling(queries, candidates, k, bands, blocks)

    initial_top_k = _top_k_entries(
        tiling, queries, candidates, lambda _, scores: scores.gather_heads(k)
    )
    min_scores = materialize(
        initial_top_k.filter(F.col("position") == k)
        .select("query_id", "score")
        .toDF("vec_id", "floor")
    )
    bounded_queries = queries.join(
        F.broadcast(min_scores) if is_broadcastable(min_scores) else min_scores,
        "vec_id",
        "left",
    )
    bounded_queries = bounded_queries.withColumn(
        "floor", F.coalesce("floor", F.lit(_NO_SCORE))
    )
    top_k = _top_k_entries(
        tiling,
        bounded_queries,
        candidates,
        lambda batch, scores: scores.collect_and_resolve(k, batch["floor"].to_numpy()),
    )
    return top_k.select(
        "query_id", F.col("position").cast("int").alias("rank"), "vec_id", "score"
    )
