"""Tests for the quality filter cascade."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)
from tillbook.llm import quality
from tillbook.llm.quality import RULES, Formula, RuleProfile

REPORT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_metrics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_and_repetitive_rows(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "\n", "#", "é\t", "\r\n"]
    rows = EDGE_CASE_ROWS + [
        (100 + size, "".join(rng.choices(fragments, k=size))) for size in range(120)
    ]
    result_df = quality.evaluate_quality(
        with_clashing_columns(documents(spark, rows)), report=REPORT_COLUMNS
    )
    actual = result_df.select("doc_id", *REPORT_COLUMNS, "words").collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_metrics(text), "extra") for doc_id, text in rows
    )


def test_each_rule_rejects_violations_and_accepts_boundary_values(spark):
    cases = [
        (random_text(50, 1), None),
        (random_text(49, 1), "too_short"),
        (" ".join([random_text(25, 2), random_text(50, 3), random_text(25, 2)]), None),
        (
            " ".join([random_text(25, 2), random_text(49, 3), random_text(25, 2)]),
            "repeated_phrases",
        ),
        ("\nmenu\n".join(random_text(10, seed) for seed in range(8)), "repeated_lines"),
        (random_text(100, 4) + "#" * 10, None),
        (random_text(100, 4) + "#" * 11, "many_symbols"),
        (random_text(60, 5).replace(" ", "x" * 12 + " "), "odd_word_length"),
        (random_text(60, 6).upper(), "shouting"),
    ]
    result_df = quality.evaluate_quality(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    expected = [(doc_id, rule, rule is None) for doc_id, (_, rule) in enumerate(cases)]
    assert (
        sorted(result_df.select("doc_id", "rejected_by", "kept").collect()) == expected
    )


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    costs = dict.fromkeys(quality.METRICS, 0)
    costs |= {"words": 100, "n_repeat_words": 900, "n_symbols": 20, "n_capitals": 50}
    failures = {
        frozenset({"many_symbols", "shouting"}): 30,
        frozenset({"too_short"}): 40,
        frozenset({"repeated_phrases"}): 200,
        frozenset({"odd_word_length"}): 1,
    }
    # "shouting" rejects 30 rows at a cost of 50, leaving none for "many_symbols" to reject.
    # Once "words" has been computed, "odd_word_length" has no additional cost.
    assert list(quality.order_rules(RULES, RuleProfile(costs, failures))) == [
        "shouting",
        "too_short",
        "odd_word_length",
        "repeated_phrases",
        "repeated_lines",
        "many_symbols",
    ]


def test_profile_counts_failures_and_identifies_expensive_metric(spark):
    docs = documents(
        spark,
        [
            (doc_id, random_text(3000 if doc_id % 4 else 20, doc_id))
            for doc_id in range(80)
        ],
    )
    profile = quality.profile_rules(docs)
    assert profile.failures == {frozenset(): 60, frozenset({"too_short"}): 20}
    assert profile.nanoseconds["n_repeat_words"] > profile.nanoseconds["n_words"] > 0


def test_cascade_short_circuits_after_rejection(spark, monkeypatch):
    raising_metric = Formula(
        ("text",),
        lambda text: F.when(text == "short", F.raise_error("measured")).otherwise(0),
    )
    monkeypatch.setitem(quality.METRICS, "trap", raising_metric)
    rules = {
        "too_short": RULES["too_short"],
        "later": Formula(("trap",), lambda value: value > 0),
    }
    result_df = quality.apply_cascade(
        documents(spark, [(1, "short"), (2, random_text(50, 1))]), rules
    )
    assert dict(result_df.select("doc_id", "rejected_by").collect()) == {
        1: "too_short",
        2: None,
    }


def test_physical_plan_has_no_python_udf_or_shuffle(spark, small_sample):
    result_df = quality.evaluate_quality(
        spark.read.parquet(f"{small_sample}/documents.parquet")
    ).filter("kept")
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
