"""Toxicity scoring with a factorization machine over hashed terms.

Spark samples the labelled texts after removing exact and near duplicates. Every term in the sample is a feature.
The model is trained on a sparse matrix, using four bytes per term of each text, and scores texts without a shuffle.
Hashes keep all 64 bits, so the many words of a long, non-toxic text do not collide with toxic terms. Features are
binary (term presence), so toxic terms are not diluted in long texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName
from tillbook.llm.arrays import from_bytes, to_byte_buffer
from tillbook.llm.documents import map_texts
from tillbook.llm.toxicity.machine import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from tillbook.llm.toxicity.sparse import SparseRows
from tillbook.llm.toxicity.terms import (
    BANDS,
    copy_bands,
    distinct_terms,
    build_term_presence_matrix,
)
from tillbook.operators.joins import lookup
from tillbook.storage import materialize, short_lived_stages

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 40_000

# Midpoint and steepness of the confidence curve. In a large vocabulary, a term with this G statistic is about as
# likely to be noise as signal. Confidence decays quickly below it.
_EVEN_EVIDENCE, _FADING = 15.0, 8
_MIN_PRIOR_SCALE = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """A trained factorization machine and its vocabulary of sorted term hashes."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is toxic, without truncating it. Null and empty texts have no terms."""
        terms, machine = self.terms, self.machine
        return map_texts(
            lambda texts: pa.array(
                machine.probabilities(build_term_presence_matrix(texts, terms))
            ),
            "double",
            text,
        )


def _select_training_examples(
    docs: DataFrame, labels_df: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to `max_rows` ids, ordered by a seeded hash, and return one `text` and `label` for each.

    A text that shares a MinHash band with an earlier text of the same label is a duplicate. It adds no information,
    so it is dropped and does not count towards `max_rows`.
    """
    id_labels_df = labels_df.select(
        "doc_id", F.col("toxic").cast("boolean").alias("label")
    ).dropna()
    id_labels_df = materialize(
        id_labels_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    # Deduplicate on narrow rows so that only the sampled texts are shuffled.
    digest = F.xxhash64("text")
    signatures_df = docs.select(
        "doc_id",
        digest.alias("digest"),
        map_texts(copy_bands, "array<long>").alias("bands"),
    )
    rank = F.struct(
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"), "doc_id", "digest"
    ).alias("rank")
    bands_df = lookup(signatures_df, id_labels_df, ["doc_id"], "inner").select(
        "label", rank, F.explode_outer("bands").alias("band")
    )
    min_ranks_df = bands_df.groupBy("label", "band").agg(F.min("rank").alias("rank"))
    deduped_df = (
        min_ranks_df.groupBy("label", "rank")
        .count()
        .filter(F.col("count") == BANDS)
        .select("label", "rank.*")
    )
    candidates_df = deduped_df.groupBy("draw", "doc_id", "label").agg(
        F.collect_set("digest").alias("digests")
    )
    sample_df = docs.select("doc_id", "text").join(
        F.broadcast(candidates_df.orderBy("draw", "doc_id").limit(max_rows)), "doc_id"
    )
    return (
        sample_df.filter(F.array_contains("digests", digest))
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def _build_vocabulary(examples_df: DataFrame) -> np.ndarray:
    """Return the sorted, distinct term hashes of the examples."""
    doc_terms_df = examples_df.select(
        map_texts(distinct_terms, "array<long>").alias("terms")
    )
    terms_df = (
        doc_terms_df.select(F.explode_outer("terms").alias("term")).dropna().distinct()
    )
    return np.sort(terms_df.toArrow()["term"].to_numpy())


def _build_training_matrix(
    examples_df: DataFrame, vocabulary: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect the feature matrix and labels, ordered by `doc_id`."""

    def pack_features(batch: pa.Array) -> pa.Array:
        features = build_term_presence_matrix(batch, vocabulary)
        return from_bytes(features.columns, features.offsets)

    rows = examples_df.select(
        "doc_id", "label", map_texts(pack_features, "binary").alias("features")
    )
    rows = rows.toArrow().sort_by("doc_id")
    packed, offsets = to_byte_buffer(rows["features"])
    columns = packed.view(np.int32)
    return (
        SparseRows(columns, offsets // columns.itemsize, len(vocabulary)),
        rows["label"].to_numpy(),
    )


def _total_entropy(num_toxic: np.ndarray, num_texts: np.ndarray) -> np.ndarray:
    """Return the label entropy multiplied by the number of texts."""
    total, *per_class = (
        count * np.log(np.maximum(count, 1))
        for count in (num_texts, num_toxic, num_texts - num_toxic)
    )
    return total - sum(per_class)


def _estimate_prior_scales(features: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Estimate each term's prior scale as its absolute log odds ratio, shrunk according to its G statistic."""
    total_texts = len(labels)
    total_toxic = labels.sum()
    num_texts, num_toxic = features.column_sums(
        np.column_stack([np.ones(total_texts), labels])
    ).T
    prior = (total_toxic + 0.5) / (total_texts + 1)
    split_entropy = _total_entropy(num_toxic, num_texts) + _total_entropy(
        total_toxic - num_toxic, total_texts - num_texts
    )
    g_statistic = 2 * (_total_entropy(total_toxic, total_texts) - split_entropy)
    log_odds = np.log(
        (num_toxic / prior + 1) / ((num_texts - num_toxic) / (1 - prior) + 1)
    )
    confidence = 1 - 1 / (1 + (g_statistic / _EVEN_EVIDENCE) ** _FADING)
    return np.abs(log_odds) * confidence + _MIN_PRIOR_SCALE


def fit_toxicity(
    docs: DataFrame,
    labels_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a toxicity model on up to `max_rows` documents labelled in `labels_df` (`doc_id`, `toxic`).

    Features come from the text only. Null ids and labels are skipped. A duplicate id yields one example, which is
    toxic if any of its labels is and uses the lexicographically greatest text left after deduplication. Exact and
    near duplicates count once per label. With no examples, every text scores 0. Training is deterministic.
    """
    with short_lived_stages():
        examples_df = materialize(
            _select_training_examples(docs, labels_df, max_rows, training.seed)
        )
        if examples_df.isEmpty():
            empty = np.zeros(0, np.int64)
            return ToxicityModel(
                empty,
                FactorizationMachine(np.array([-np.inf]), empty, np.zeros((0, 1))),
            )
        vocabulary = _build_vocabulary(examples_df)
        features, labels = _build_training_matrix(examples_df, vocabulary)
    return ToxicityModel(
        vocabulary,
        fit_factorization_machine(
            features, labels, _estimate_prior_scales(features, labels), training
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged and including duplicates. Empty input stays empty."""
    return docs.filter(model.score() < threshold)
