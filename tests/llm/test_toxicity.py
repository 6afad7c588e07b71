"""Test the toxicity classifier. The insults and group names are fictional."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    INSULTS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_labelled_rows,
    random_text,
    with_clashing_columns,
)
from tillbook.llm import jobs, toxicity
from tillbook.llm.toxicity.machine import FactorizationMachine, TrainingConfig

LABELLED_SCHEMA = "doc_id long, text string, toxic int"
GROUPS = ("martians", "goblins", "pixies", "yetis")


def test_factorization_machine_sums_pairwise_interactions_of_active_features():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=5)
    factors = rng.normal(size=(5, 3))
    logit = (
        0.3
        + weights[[0, 2, 3]].sum()
        + factors[0] @ factors[2]
        + factors[0] @ factors[3]
        + factors[2] @ factors[3]
    )
    model = FactorizationMachine(np.array([0.3]), weights, factors)
    assert model.probabilities(np.array([[1, 0, 1, 1, 0]], bool)) == pytest.approx(
        [1 / (1 + np.exp(-logit))]
    )


def test_learns_insult_group_interaction_that_linear_model_misses(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(1600):
        pair = rng.sample(INSULTS + GROUPS, 2)
        rows.append(
            (
                doc_id,
                " ".join([random_text(8, doc_id), *pair]),
                int((pair[0] in INSULTS) != (pair[1] in INSULTS)),
            )
        )
    train_df = documents(spark, rows[:1200], LABELLED_SCHEMA)
    test_df = documents(spark, rows[1200:], LABELLED_SCHEMA)

    def compute_accuracy(config: TrainingConfig) -> float:
        score = toxicity.fit_toxicity(train_df, train_df, training=config).score()
        return test_df.filter((score >= 0.5).cast("int") == test_df.toxic).count() / 400

    assert compute_accuracy(TrainingConfig()) > 0.97
    assert compute_accuracy(TrainingConfig(rank=0)) < 0.75


@pytest.mark.parametrize("words", [60, 600])
def test_learns_rare_word_pair_among_thousands_of_more_frequent_words(spark, words):
    # Each word of the pair appears in 1% of the texts, and 25% of those are toxic, matching the overall base rate.
    cases = [("soggy yetis", 1), *[("soggy", 0), ("yetis", 0)] * 3]
    suffixes = cases * 25 + [(INSULTS[0], 1)] * 2475 + [("", 0)] * 7350
    train_rows = [
        (doc_id, f"{random_text(words, doc_id)} {suffix}", label)
        for doc_id, (suffix, label) in enumerate(suffixes)
    ]
    test_rows = [
        (doc_id, f"{random_text(60, ~doc_id)} {suffix}", label)
        for doc_id, (suffix, label) in enumerate(cases * 10)
    ]
    train_df = documents(spark, train_rows, LABELLED_SCHEMA)
    filtered_df = toxicity.drop_toxic(
        documents(spark, test_rows, LABELLED_SCHEMA),
        toxicity.fit_toxicity(train_df, train_df),
    )
    assert sort_rows(filtered_df.collect()) == sort_rows(
        row for row in test_rows if not row[2]
    )


def test_learns_thousands_of_predictive_terms(spark):
    insults = [f"{i:04}" for i in range(2100)]
    toxic_rows = [
        (doc_id, f"{random_text(4, doc_id)} {insult}", 1)
        for doc_id, insult in enumerate(insults * 6)
    ]
    train_df = documents(
        spark,
        toxic_rows
        + [
            (doc_id, random_text(4, doc_id), 0)
            for doc_id in range(len(toxic_rows), 36_000)
        ],
        LABELLED_SCHEMA,
    )
    test_df = documents(spark, list(enumerate(["", *insults])))
    scores = dict(
        test_df.select(
            "text", toxicity.fit_toxicity(train_df, train_df).score()
        ).collect()
    )
    assert sum(scores[insult] > scores[""] for insult in insults) == len(insults)


@pytest.mark.parametrize("changed_words", [0, 40])
def test_detects_insults_when_long_duplicates_make_up_a_third_of_training_rows(
    spark, changed_words
):
    rng = random.Random(3)
    rows = make_labelled_rows(800)
    benign_words = [f"{i:04}" for i in range(2200)]
    duplicates = []
    for doc_id in range(1000, 1300):
        words_to_edit = set(rng.sample(benign_words, changed_words))
        words = [
            f"{word}x{doc_id}" if word in words_to_edit else word
            for word in benign_words
        ]
        duplicates.append((doc_id, " ".join([*words, INSULTS[0]]), 1))
    train_df = documents(spark, rows[:600] + duplicates, LABELLED_SCHEMA)
    filtered_df = toxicity.drop_toxic(
        documents(spark, rows[600:], LABELLED_SCHEMA),
        toxicity.fit_toxicity(train_df, train_df),
    )
    assert sort_rows(filtered_df.collect()) == sort_rows(
        row for row in rows[600:] if not row[2]
    )


def test_training_sample_is_deduplicated_per_label(spark):
    exact_duplicates = [
        (doc_id, random_text(300, -1), doc_id % 2) for doc_id in range(100, 300)
    ]
    near_duplicates = [
        (doc_id, f"{random_text(300, -1)} {doc_id}", 1) for doc_id in range(300, 500)
    ]
    train_df = documents(
        spark,
        make_labelled_rows(100) + exact_duplicates + near_duplicates,
        LABELLED_SCHEMA,
    )
    sample = sorted(
        toxicity._select_training_examples(train_df, train_df, max_rows=110, seed=0)
        .select("doc_id", "label")
        .collect()
    )
    assert [row.doc_id for row in sample[:100]] == list(range(100))
    assert sorted(row.label for row in sample[100:]) == [False, True]


def test_unrelated_texts_sharing_a_small_vocabulary_are_not_deduplicated(spark):
    train_df = documents(
        spark,
        [(doc_id, random_text(3000, doc_id), 0) for doc_id in range(60)],
        LABELLED_SCHEMA,
    )
    assert (
        toxicity._select_training_examples(
            train_df, train_df, max_rows=100, seed=0
        ).count()
        == 60
    )


def test_keeps_edge_case_rows_and_detects_insults_at_end_of_long_text(spark):
    rows = make_labelled_rows(300)
    edge_cases = [
        (None, "x", 1),
        (900, None, 0),
        (901, "y", None),
        rows[0],
        (*rows[4][:2], 0),
    ]
    train_df = with_clashing_columns(
        documents(spark, rows + edge_cases, LABELLED_SCHEMA)
    )
    docs_df = with_clashing_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, (50, random_text(30_000, 1) + " NITWIT, “dunce”!")]
        )
    )
    filtered_df = toxicity.drop_toxic(
        docs_df, toxicity.fit_toxicity(train_df, train_df)
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        EDGE_CASE_ROWS
    )


def test_capped_training_sample_is_independent_of_partitioning(spark):
    rows = make_labelled_rows(400)
    dfs = documents(spark, rows, LABELLED_SCHEMA), documents(
        spark, rows[::-1], LABELLED_SCHEMA
    ).repartition(5)
    model_a, model_b = (toxicity.fit_toxicity(df, df, max_rows=150) for df in dfs)
    assert np.array_equal(model_a.terms, model_b.terms) and np.array_equal(
        model_a.machine.weights, model_b.machine.weights
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, 0)], [(1, "calm words", 0), (2, "calm", 0)]]
)
def test_drops_nothing_without_toxic_training_examples(spark, rows):
    train_df = documents(spark, rows, LABELLED_SCHEMA)
    assert toxicity.drop_toxic(
        documents(spark, EDGE_CASE_ROWS), toxicity.fit_toxicity(train_df, train_df)
    ).count() == len(EDGE_CASE_ROWS)


def test_precision_and_recall_on_held_out_sample(spark, large_sample):
    labels_df = spark.read.parquet(f"{large_sample}/labels.parquet")
    scored_df = (
        jobs.score_toxicity(spark, large_sample)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = scored_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    # Some junk documents in the sample are labelled toxic but contain no toxic words, which limits recall.
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.85
    )
