"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages process
text of any length without truncation, treat null text as empty, and return empty output for empty input. All
but the last preserve every input column, regardless of its name, and leave null values unchanged.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import jobs, mixing, pii, simhash, toxicity
from tillbook.storage import release, materialize_with_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`.

    Classification depends only on the text, so duplicate rows get the same result.
    """
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster, linking SimHashes of three-word shingles within Hamming distance 2.

    The document with the smallest ID is kept (nulls last). Duplicate rows collapse to one, as do all texts
    with no words.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=2)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII in every row. Replacing a date can change the text length, so `n_chars` is recomputed."""
    pseudonymized_df = pii.pseudonymize(
        docs, jobs.get_pseudonym_secret(spark), spans=None
    )
    if "n_chars" not in docs.columns:
        return pseudonymized_df
    return pseudonymized_df.withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    Null sources are treated as one source, duplicate rows count separately, and ties are broken by a seeded hash.
    """
    return mixing.mix_sources(docs, jobs.DEFAULT_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and flag whether the token IDs decode to the original text."""
    round_trip = jobs.build_default_tokenizer(docs).round_trip()
    return docs.select(
        "doc_id",
        "source",
        round_trip["ids"].alias("token_ids"),
        F.size(round_trip["ids"]).cast("long").alias("n_tokens"),
        (round_trip["decoded"] == F.coalesce("text", F.lit(""))).alias(
            "decodes_exactly"
        ),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("pii", pseudonymize),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared folder, so losing an executor only reruns
    its tasks from the current stage. Intermediate output is deleted once the next stage completes.
    """
    source_df = docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        if previous_df is not source_df:
            release(previous_df)
    return docs
