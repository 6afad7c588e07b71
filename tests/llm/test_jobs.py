"""End-to-end tests for the corpus jobs and pipeline, run on Parquet input tables."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.comparing import assert_tables_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_labelled_rows,
    random_text,
    with_clashing_columns,
    write_corpus,
)
from tillbook import storage
from tillbook.llm import jobs, sql
from tillbook.llm.__main__ import main

# Dummy card number, not real PII.
CARD_NUMBER = "4111111111111111"


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    labelled_rows = [
        (doc_id + 1000, text.replace(" ", "s "), toxic)
        for doc_id, text, toxic in make_labelled_rows(200)
    ]
    base_text = random_text(500, -2)
    injected_rows = [
        (2000, base_text, "b"),
        (2001, base_text + " more", "b"),
        (2002, f"{random_text(60, -3)} {CARD_NUMBER}", "a"),
    ]
    docs = [
        (doc_id, text, "abb"[doc_id % 3]) for doc_id, text, _ in labelled_rows
    ] + injected_rows
    labels = [(doc_id, toxic) for doc_id, _, toxic in labelled_rows]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        docs + [(*row, None) for row in EDGE_CASE_ROWS],
        labels,
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.judge_documents, sql.DOCUMENT_VERDICTS),
        (jobs.nearest_embeddings, sql.NEAREST_EMBEDDINGS),
        (jobs.archive_pages, sql.ARCHIVED_PAGES),
    ],
    ids=["verdicts", "embeddings", "pages"],
)
def test_job_matches_reference_sql(spark, small_sample, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{small_sample}/{name}.parquet").create_view(name)
        assert_tables_equal(
            job(spark, small_sample).toArrow(),
            connection.sql(statement).to_arrow_table(),
        )


@pytest.mark.parametrize("job", [*jobs.JOBS, corpus_pipeline.run])
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [], [])).collect() == []


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    source_df = docs = storage.materialize(
        with_clashing_columns(jobs.read_documents(spark, corpus))
    )
    outputs = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source_df.dtypes
        docs = storage.materialize(stage(spark, docs, corpus))
        outputs[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }

    assert id_counts["input"] - id_counts["toxicity"] == Counter(range(1000, 1200, 4))
    assert id_counts["toxicity"] - id_counts["near_dedup"] == Counter(
        [2, 3, 6, 7, None, 2001]
    )
    assert id_counts["pii"] == id_counts["near_dedup"]
    (pseudonymized_text,) = {row.text for row in outputs["pii"]} - {
        row.text for row in outputs["near_dedup"]
    }
    assert (
        pseudonymized_text.startswith(random_text(60, -3))
        and CARD_NUMBER not in pseudonymized_text
    )
    assert (
        set(id_counts["mixing"]) <= set(id_counts["pii"])
        and max(id_counts["mixing"].values()) == 3
    )
    assert id_counts["bpe"] == id_counts["mixing"]
    assert all(
        row.decodes_exactly and row.n_tokens == len(row.token_ids)
        for row in outputs["bpe"]
    )


def test_pipeline_is_deterministic_and_cleans_up_intermediate_output(spark, corpus):
    stage_glob = storage.join_path(
        storage.literal_path(storage.get_shared_folder(spark)), "tillbook", "stage-*"
    )
    initial_count = len(storage.matching_paths(spark, stage_glob))
    first_run, second_run = (
        corpus_pipeline.run(spark, corpus).collect() for _ in range(2)
    )
    assert first_run and sort_rows(first_run) == sort_rows(second_run)
    assert len(storage.matching_paths(spark, stage_glob)) == initial_count + 2


def test_cli_passes_options_and_saves_result(spark, small_sample, tmp_path):
    assert (
        main(
            [
                "nearest_embeddings",
                "--input",
                small_sample,
                "--k",
                "2",
                "--save-to",
                str(tmp_path),
            ]
        )
        == 0
    )
    rank_counts_df = (
        spark.read.parquet(str(tmp_path / "nearest_embeddings")).groupBy("rank").count()
    )
    assert sorted(rank_counts_df.collect()) == [(1, 10), (2, 10)]
