"""Queries that run each operator over the full tables in an input directory, using production parameters."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from wardlake.llm import (
    bpe,
    chat,
    decontamination,
    line_dedup,
    pii,
    quality,
    simhash,
    suffix_dedup,
    toxicity,
)
from wardlake.llm.corpus import read_table
from wardlake.storage.scratch import new_scratch_path

TOKENIZER_NAME = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3
PSEUDONYM_KEY_CONF = "spark.wardlake.pseudonym.secret"

# Fallback key that makes trial runs reproducible. It is public, so it provides no security.
_DEMO_KEY = "for trial runs only"


def default_tokenizer_file() -> str:
    """Return the path of the default tokenizer file under the ``TOKENIZER_DIR`` environment variable's directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the heuristic rules and the trained quality model."""
    docs = read_table(spark, input_dir, "documents")
    return quality.assess_quality(
        docs, quality.fit_quality_model(docs, read_table(spark, input_dir, "labels"))
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, input_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per (document, benchmark item) pair where the document leaks the item."""
    docs, benchmark_df = (
        read_table(spark, input_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark_df)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label. A quarter of the ids are held out for evaluation."""
    docs, labels = (
        read_table(spark, input_dir, table) for table in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    scores_df = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, labels.filter(~held_out))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_digests(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, input_dir, "documents")
    return bpe.round_trip_documents(
        docs, tokenizer_file or default_tokenizer_file()
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def chat_perspectives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each conversation as training data from the perspective of each participant."""
    return chat.rotate_perspectives(read_table(spark, input_dir, "conversations"))


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document with near-duplicates of earlier lines removed, and report which lines were dropped."""
    return line_dedup.report_similar_lines(read_table(spark, input_dir, "documents"))


def repeated_passage_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, with a SHA-256 digest of the remaining bytes."""
    return suffix_dedup.remove_repeated_passages(
        read_table(spark, input_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pseudonymized_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymized, using the secret key from the Spark session config."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set: anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
        )
    pseudonymized_df = pii.pseudonymize(
        read_table(spark, input_dir, "documents"), (key or _DEMO_KEY).encode()
    )
    return pseudonymized_df.withColumn("n_replaced", size("spans").cast("long"))
