"""Text quality rules evaluated as a short-circuit filter cascade, using only built-in Spark expressions.

Each rule is a predicate over a few text metrics. A profiling job times every metric and evaluates every rule on a
sample. The rules are then ordered greedily by the number of remaining documents they reject per unit of marginal
cost (Babu et al., "Adaptive Ordering of Pipelined Stream Filters", 2004). The cascade is a single nested CASE
expression that computes a metric only when a document reaches the first rule that needs it. The sample affects
rule order and performance, but never whether a document is kept. The cascade requires no shuffle.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import WORD_PATTERN, text_or_empty, words_of

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Formula:
    """An expression over named metrics or `text`. When used as a rule, it is true if the text fails the check."""

    needs: tuple[str, ...]
    expression: Callable[..., Column]

    def of(self, columns: Mapping[str, Column]) -> Column:
        return self.expression(*(columns[name] for name in self.needs))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so that it is evaluated once, no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def _count(pattern: str) -> Formula:
    return Formula(
        ("text",), lambda text: F.regexp_count(text, F.lit(pattern)).cast("long")
    )


def _size(items: Column) -> Column:
    return F.size(items).cast("long")


def _repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of duplicate windows by comparing adjacent elements of the sorted `windows`."""

    def equals_at(window: Column, index: Column) -> Column:
        other = F.get(windows, index)
        return (window["hash"] == other["hash"]) & (window["words"] == other["words"])

    repeated = F.filter(
        windows, lambda window, i: equals_at(window, i - 1) | equals_at(window, i + 1)
    )
    return F.sort_array(repeated["start"])


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, i: F.least(F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)),
    )
    return F.aggregate(increments, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams in O(n log n) by sorting. The hash only speeds up comparisons."""

    def build_window(_: Column, start: Column) -> Column:
        ngram = [words[start + offset] for offset in range(REPEAT_WINDOW)]
        return F.struct(
            F.xxhash64(*ngram).alias("hash"),
            F.struct(*ngram).alias("words"),
            start.alias("start"),
        )

    last_words = F.slice(words, REPEAT_WINDOW, F.size(words))
    return _let(
        _let(
            F.sort_array(F.transform(last_words, build_window)), _repeated_window_starts
        ),
        _count_covered_words,
    )


# Each metric must be listed after its dependencies.
METRICS = {
    "words": Formula(("text",), words_of),
    "lines": Formula(
        ("text",),
        lambda text: F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        ),
    ),
    "n_words": Formula(("words",), _size),
    "n_lines": Formula(("lines",), _size),
    "word_chars": Formula(
        ("words",), lambda words: F.length(F.concat_ws("", words)).cast("long")
    ),
    "n_symbols": _count(SYMBOL_PATTERN),
    "n_capitals": _count(r"\p{Lu}"),
    "n_dup_lines": Formula(
        ("lines",), lambda lines: _size(lines) - _size(F.array_distinct(lines))
    ),
    "n_repeat_words": Formula(("words",), _count_repeated_words),
}

# Thresholds follow Rae et al., "Scaling Language Models" (2021), relaxed for languages other than English.
RULES = {
    "too_short": Formula(("n_words",), lambda words: words < 50),
    "repeated_phrases": Formula(
        ("n_repeat_words", "n_words"), lambda repeats, words: 100 * repeats > 50 * words
    ),
    "repeated_lines": Formula(
        ("n_dup_lines", "n_lines"), lambda repeats, lines: 100 * repeats > 30 * lines
    ),
    "many_symbols": Formula(
        ("n_symbols", "n_words"), lambda symbols, words: 100 * symbols > 10 * words
    ),
    "odd_word_length": Formula(
        ("word_chars", "n_words"),
        lambda chars, words: ~chars.between(2 * words, 15 * words),
    ),
    "shouting": Formula(
        ("n_capitals", "text"),
        lambda capitals, text: 100 * capitals > 40.0 * F.length(text),
    ),
}


def _resolve_dependencies(names: Iterable[str]) -> set[str]:
    """Return the named metrics and their transitive dependencies."""
    return {
        dep
        for name in names
        if name in METRICS
        for dep in (name, *_resolve_dependencies(METRICS[name].needs))
    }


def _with_metrics(
    names: Iterable[str], columns: dict[str, Column], body: Callable[[dict], Column]
) -> Column:
    """Compute the required metrics that are missing from `columns`, then call `body` with all available columns."""
    missing = _resolve_dependencies(names) - columns.keys()
    if not missing:
        return body(columns)
    name = next(name for name in METRICS if name in missing)
    return _let(
        METRICS[name].of(columns),
        lambda value: _with_metrics(missing, columns | {name: value}, body),
    )


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: the time spent on each metric and the document count for each set of failed rules."""

    nanoseconds: Mapping[str, float]
    failures: Mapping[frozenset[str], int]


def profile_rules(
    docs: DataFrame,
    rules: Mapping[str, Formula] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> RuleProfile:
    """Evaluate the rules on about `sample_rows` documents, timing each metric on the executors."""
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    required = _resolve_dependencies(
        name for rule in rules.values() for name in rule.needs
    )
    metric_names = [name for name in METRICS if name in required]
    sample_df = docs.select(text_or_empty().alias("text")).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    columns = {"text": F.col("text")}
    for name in metric_names:
        timed = F.struct(
            nano_time.alias("began"),
            METRICS[name].of(columns).alias("value"),
            nano_time.alias("ended"),
        )
        sample_df = sample_df.withColumn(name, F.explode(F.array(timed)))
        columns[name] = F.col(name)["value"]
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.of(columns), name) for name, rule in rules.items()))
    )
    durations = [
        F.sum(F.col(name)["ended"] - F.col(name)["began"]).alias(name)
        for name in metric_names
    ]
    stats = (
        sample_df.groupBy(failed_rules.alias("failed"))
        .agg(F.count("*").alias("texts"), *durations)
        .collect()
    )
    return RuleProfile(
        {name: sum(row[name] for row in stats) for name in metric_names},
        {frozenset(row.failed): row.texts for row in stats},
    )


def order_rules(
    rules: Mapping[str, Formula], profile: RuleProfile
) -> dict[str, Formula]:
    """Order the rules by rejections per unit cost. Each metric's cost counts once, and ties keep the input order."""
    ordered: dict[str, Formula] = {}
    computed: set[str] = set()

    def rejections_per_cost(name: str) -> float:
        rejected = sum(
            n
            for failed, n in profile.failures.items()
            if name in failed and failed.isdisjoint(ordered)
        )
        return rejected / (
            1
            + sum(
                profile.nanoseconds[metric]
                for metric in _resolve_dependencies(rules[name].needs) - computed
            )
        )

    while remaining := [name for name in rules if name not in ordered]:
        best = max(remaining, key=rejections_per_cost)
        ordered[best] = rules[best]
        computed |= _resolve_dependencies(rules[best].needs)
    return ordered


def _first_failed_rule(
    rules: Sequence[tuple[str, Formula]], columns: dict[str, Column]
) -> Column:
    if not rules:
        return F.lit(None).cast("string")
    (name, rule), *remaining = rules
    return _with_metrics(
        rule.needs,
        columns,
        lambda metrics: F.when(rule.of(metrics), name).otherwise(
            _first_failed_rule(remaining, metrics)
        ),
    )


def apply_cascade(
    docs: DataFrame, rules: Mapping[str, Formula], report: Sequence[str] = ()
) -> DataFrame:
    """Add `rejected_by` (the first failed rule, or null if all pass) and the metrics listed in `report`.

    Reported metrics are computed for every document and reused by the rules.
    """

    def build_result(columns: dict[str, Column]) -> Column:
        rejected_by = _first_failed_rule(list(rules.items()), columns).alias(
            "rejected_by"
        )
        return F.struct(*(columns[name].alias(name) for name in report), rejected_by)

    # A generator is evaluated once per row, whereas Spark would inline a plain column into every filter that uses it.
    result_columns = F.inline(
        F.array(_with_metrics(report, {"text": text_or_empty()}, build_result))
    )
    return docs.drop(*report, "rejected_by").select("*", result_columns)


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, Formula] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `kept`, `rejected_by` and the metrics in `report` to every row, running the rules in cost-based order.

    If a document fails several rules, `rejected_by` names the first one evaluated, which can vary between runs.
    Null text is treated as empty, so its metrics are 0 and it is rejected as too short. Text is never truncated.
    Duplicate rows are evaluated independently, other columns may be null, and empty input produces empty output.
    """
    ordered = order_rules(rules, profile_rules(docs, rules, sample_rows))
    return apply_cascade(docs, ordered, report).withColumn(
        "kept", F.isnull("rejected_by")
    )
