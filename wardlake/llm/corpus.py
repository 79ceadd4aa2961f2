"""Spark helpers shared by the operators: document keys, training samples and materialization of intermediate results."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from wardlake.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def text_key() -> Column:
    """Return a hash of the text, used to distinguish rows with the same ``doc_id`` but different text."""
    return xxhash64(text_or_empty())


def store(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back. Shuffle files are cleaned up right after the write."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, options)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def join_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``results``, which has one row per ``doc_id`` and ``text_key``, to the documents.

    The results are added as a single struct column, uniquely named to avoid collisions with input columns. Return the
    joined DataFrame and that column's name.
    """
    result_name = f"result_{uuid4().hex}"
    result_col = col(result_name)
    join_condition = col("doc_id").eqNullSafe(result_col["doc_id"]) & (
        text_key() == result_col["text_key"]
    )
    return (
        docs.join(results.select(struct("*").alias(result_name)), join_condition, how),
        result_name,
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, size: int
) -> DataFrame:
    """Sample up to ``size`` documents deterministically by id hash, returning ``doc_id``, ``text`` and ``label``.

    Null ids and labels are dropped. Duplicate ids are resolved by taking the maximum label and the minimum text.
    """
    labels_df = labels.select("doc_id", col(label).cast("int").alias("label")).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_df = labels_df.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled_df = matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(size)
    texts_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_df), "doc_id"
    )
    return texts_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
