"""Helpers for creating, combining, comparing and repartitioning DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    from_json,
    inline,
    isnull,
    least,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

_COPIES_PER_CHUNK = 100_000


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so joins and unions with it are optimised away."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .filter(lit(False))
    )


def literal_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters. Unlike ``createDataFrame``, this starts no Python workers."""
    parsed_rows = from_json(
        lit(json.dumps(rows)), ArrayType(StructType.fromDDL(schema))
    )
    return spark.range(1, numPartitions=1).select(inline(parsed_rows))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. Raises an error if their columns differ."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, using a fixed count so AQE does not coalesce partitions by their input size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def rebalance_for_write(
    df: DataFrame, partition_expr: Column | None = None
) -> DataFrame:
    """Rebalance to avoid small files, e.g. after a selective filter or when writing many partitions."""
    if partition_expr is None:
        return df.hint("rebalance")
    return (
        df.withColumn("_part", partition_expr).hint("rebalance", "_part").drop("_part")
    )


def net_changes(removed_df: DataFrame, added_df: DataFrame) -> DataFrame:
    """Return each row whose count differs between the inputs, with ``copies`` as times added minus times removed."""
    signed_df = removed_df.withColumn("copies", lit(-1)).unionByName(
        added_df.withColumn("copies", lit(1))
    )
    return (
        signed_df.groupBy(*added_df.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") != 0)
    )


def fingerprint(df: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum, computed in one scan without shuffling rows."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(28,0)"))).first())


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Large counts are first split into chunks that are distributed across tasks.
    """
    chunk_starts = sequence(lit(0), col(count_col) - 1, lit(_COPIES_PER_CHUNK))
    chunks_df = df.filter(col(count_col) > 0).withColumn(
        "_start", explode(chunk_starts)
    )
    chunk_size = least(col(count_col) - col("_start"), lit(_COPIES_PER_CHUNK)).cast(
        "int"
    )
    replicated_df = repartition_for_fanout(chunks_df, *chunks_df.columns).withColumn(
        "_copy", explode(array_repeat(lit(0), chunk_size))
    )
    return replicated_df.drop(count_col, "_start", "_copy")
