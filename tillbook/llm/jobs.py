"""Jobs that run each corpus operator on a folder of tables and return one summary row per document or match."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import make_struct
from tillbook.llm import (
    bpe,
    licenses,
    mixing,
    pii,
    quality,
    repeats,
    search,
    simhash,
    toxicity,
    warc,
)
from tillbook.operators.shaping import repartition_if_small
from tillbook.sources.tables import read_landed
from tillbook.storage import estimate_size_bytes, join_path, create_scratch_folder

SECRET_CONF_KEY = "spark.tillbook.pseudonym.secret"
DEMO_SECRET = "public secret for trial runs"

TOKENIZER_FILE = "byte_bpe_50k.json"
DEFAULT_MIX = mixing.MixConfig(
    mixing.round_robin_weights([5, 2, 1]), share=1.0, max_copies=3
)

_SMALL_TABLE_BYTES = 16 * 2**20

log = logging.getLogger(__name__)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read `documents`. A small table is often a single Parquet row group, so it is repartitioned across all cores."""
    docs = read_landed(spark, folder, "documents")
    return (
        repartition_if_small(docs, "doc_id")
        if estimate_size_bytes(docs) < _SMALL_TABLE_BYTES
        else docs
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the configured secret, or the demo secret if unset. The key's name makes Spark redact it in logs."""
    secret = spark.conf.get(SECRET_CONF_KEY, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONF_KEY
        )
    return secret or DEMO_SECRET


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with its PII pseudonymized, along with the count and spans of the replacements."""
    pseudonymized = pii.pseudonymize(
        read_documents(spark, folder), get_pseudonym_secret(spark)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("pii_spans").cast("long").alias("n_replaced"),
        "pii_spans",
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails either base rule, and whether it passes all rules."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.evaluate_quality(read_documents(spark, folder), report=metrics)
    base_failed = quality.RULES["too_short"].of(evaluated) | quality.RULES[
        "repeated_phrases"
    ].of(evaluated)
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def nearest_embeddings(
    spark: SparkSession, folder: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Return the top `k` inner products for each id divisible by `query_step`, with vectors quantized to 1/256."""
    embeddings = read_landed(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize("embedding", 256).alias("vector")
    )
    return search.top_inner_products(
        vectors.filter(F.col("vec_id") % query_step == 0), vectors, k
    )


def build_default_tokenizer(
    docs: DataFrame, tokenizer_file: str | None = None
) -> bpe.Tokenizer:
    """Compile a tokenizer for `docs`, by default from the local folder set in `TOKENIZER_DIR`."""
    path = tokenizer_file or join_path(
        "file:" + os.path.abspath(os.environ["TOKENIZER_DIR"]), TOKENIZER_FILE
    )
    return bpe.compile_tokenizer(docs, path)


def round_trip_tokens(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each text's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_documents(spark, folder)
    tokenized = docs.select(
        "doc_id",
        build_default_tokenizer(docs, tokenizer_file).round_trip().alias("trip"),
    )
    return tokenized.select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the remaining text."""
    return repeats.remove_repeats(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archive_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read each record back through the index and summarize it."""
    pages = read_landed(spark, folder, "pages")
    records = warc.write_archive(pages, output or create_scratch_folder(spark)).fetch(
        pages
    )
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def plan_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, along with its source's target."""
    plan = mixing.plan_mix(read_documents(spark, folder), DEFAULT_MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _is_holdout() -> Column:
    """Flag a deterministic 20% of ids whose labels are held out from training for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's `labels` table, excluding the holdout set."""
    labels = read_landed(spark, folder, "labels").filter(~_is_holdout())
    return toxicity.fit_toxicity(read_documents(spark, folder), labels)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    score = train_toxicity_model(spark, folder).score().alias("score")
    scored = read_documents(spark, folder).select(
        "doc_id", _is_holdout().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's highest-coverage license, if any, and all its license matches with their spans."""
    scanned = licenses.scan_licenses(read_documents(spark, folder))
    candidates = F.transform(
        "license_matches",
        lambda match: make_struct(coverage=match.coverage, license=match.license),
    )
    best_match = F.array_max(candidates)
    return scanned.select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["coverage"].alias("coverage"),
        F.size("license_matches").cast("long").alias("n_matches"),
        "license_matches",
    )


JOBS = (
    pseudonymize_documents,
    judge_documents,
    nearest_embeddings,
    round_trip_tokens,
    remove_repeated_passages,
    archive_pages,
    plan_source_mix,
    group_near_duplicates,
    score_toxicity,
    find_licenses,
)
