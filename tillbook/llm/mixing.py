"""Mix sources to target weights by systematic sampling (Madow, 1949).

Each source gets a target word count, so each of its documents has `target / source_size` expected copies. The
documents are sorted, their expected copies are accumulated from one random offset per source, and a document is
sampled once for each integer that the cumulative sum crosses at that document. Because documents are sorted by
size, each source deviates from its target by less than its longest document; independent sampling would deviate
far more.

The sorted rows are range-partitioned, so a skewed source spans many tasks. Sources are kept in a DataFrame, so
there is no limit on their number.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import join_decisions_to_docs, row_key, words_of
from tillbook.operators.joins import lookup
from tillbook.operators.ordering import with_row_number
from tillbook.operators.shaping import REPEAT_CHUNK_SIZE, repeat_rows
from tillbook.storage import materialize, release

# Adds a non-negative `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

# Expected copies are summed as decimals, so rounding error never gives a document an extra copy.
COPIES_TYPE = "decimal(18, 12)"
COPIES_SCALE_FACTOR = 10**12


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The key None matches documents with a null source."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [F.asc_nulls_last("source")], "turn")
        weight_col = F.lit([float(weight) for weight in weights])[
            (F.col("turn") - 1) % len(weights)
        ]
        return ranked.withColumn("weight", weight_col).drop("turn")

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `share` times the corpus word count, with at most `max_copies` copies per document."""

    weights: WeightFunction
    share: float = 1.0
    max_copies: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_copies < 1:
            raise ValueError(
                "share must not be negative, and max_copies must be at least 1"
            )


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, iteratively redistributing the excess from sources that reach their cap."""
    cap = F.col("source_size") * config.max_copies
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_words = F.sum("source_size") * config.share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _systematic_sample_copies(seed: int) -> Column:
    """Compute each document's copy count. The rate is constant per source, so the cumulative sum is rate * rank."""
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).cast(
        COPIES_TYPE
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(COPIES_SCALE_FACTOR))
        / COPIES_SCALE_FACTOR
    ).cast(COPIES_TYPE)
    prefix_sum = offset + rate * (F.col("position") - F.col("first_position")).cast(
        "decimal(15, 0)"
    )
    return (F.floor(prefix_sum + rate) - F.floor(prefix_sum)).cast("int")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `row_key`, `source`, `size`, `source_size`, `target` and `copies` for each row of `docs`.

    Sizes are word counts; null and empty texts have size 0, and a source with no words is not sampled. A null
    source is treated as its own source. Duplicate rows and rows with a null id are each counted. Ties in size are
    broken by a seeded hash, so the plan does not depend on partitioning. Empty input gives an empty plan.
    """
    doc_sizes = docs.select(
        "doc_id", row_key(docs), "source", F.size(words_of()).cast("long").alias("size")
    )
    # A materialized row id breaks ties between duplicate rows, so they can also span partitions.
    numbered = materialize(
        doc_sizes.withColumn("row_no", F.monotonically_increasing_id())
    )
    ranked = with_row_number(
        numbered,
        ["source", "size", F.xxhash64(F.lit(config.seed), "row_key"), "row_no"],
    )
    release(numbered)
    sources = ranked.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("position").alias("first_position")
    )
    targets = _allocate_targets(materialize(config.weights(sources)), config)
    return lookup(
        ranked.withColumn("source_key", F.struct("source")),
        targets.withColumn("source_key", F.struct("source")).drop("source"),
        ["source_key"],
    ).select(
        *doc_sizes.columns,
        "source_size",
        "target",
        _systematic_sample_copies(config.seed).alias("copies")
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, chunk: int = REPEAT_CHUNK_SIZE
) -> DataFrame:
    """Return the mixed corpus: each row of `docs`, unchanged, repeated as many times as `plan_mix` specifies.

    Identical rows are shuffled as a single row. If they need more than `chunk` copies in total, the replication is
    split across tasks.
    """
    plan = plan_mix(docs, config).filter("copies > 0")
    copy_counts = materialize(
        plan.groupBy("row_key").agg(F.sum("copies").alias("copies"))
    )
    regular = copy_counts.filter(F.col("copies") <= chunk)
    skewed = copy_counts.filter(F.col("copies") > chunk)
    mixed = (
        join_decisions_to_docs(docs, regular)
        .select("doc", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc.*")
    )
    if skewed.isEmpty():
        return mixed
    return mixed.union(
        repeat_rows(join_decisions_to_docs(docs, skewed), "copies", chunk=chunk).select(
            "doc.*"
        )
    )
