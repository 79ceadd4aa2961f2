"""Helpers for loads. A load is the batch of rows ingested by one run, identified by ``load_ts``.

In Python, a load's name is its timestamp string, which sorts chronologically. Listing loads collects one
row per run, regardless of table size.
"""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    month,
    pmod,
    translate,
    xxhash64,
    year,
)

from wardlake.functions.logic import any_of
from wardlake.functions.parsing import moment


def format_load_name(iso_timestamp: str) -> str:
    """Convert an ISO date or timestamp to a load name, matching Spark's timestamp string format."""
    seconds, _, fraction = str(datetime.fromisoformat(iso_timestamp)).partition(".")
    return f"{seconds}.{fraction.rstrip('0')}" if fraction else seconds


def utc_now() -> str:
    """Return the current UTC time to the second, formatted as a load or run name."""
    return datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")


def count_rows_by_load(df: DataFrame) -> dict[str, int]:
    """Return the row count of each load, oldest first."""
    counts_df = (
        df.groupBy("load_ts").count().select(col("load_ts").cast("string"), "count")
    )
    return dict(sorted(counts_df.collect()))


def compute_load_checksums(df: DataFrame) -> dict[str, int]:
    """Return a positive checksum of each load's rows, oldest load first."""
    checksums_df = df.groupBy("load_ts").agg(checksum(df.columns).alias("sum"))
    return dict(
        sorted(checksums_df.select(col("load_ts").cast("string"), "sum").collect())
    )


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for a positive checksum that is independent of row order."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    hash_sum = F.sum(xxhash64(*columns, *map(isnull, columns)).cast("decimal(28,0)"))
    return pmod(hash_sum, lit(2**62)).cast("bigint") + 1


def in_loads(loads: Iterable[str], timestamp_col: str = "load_ts") -> Column:
    """Return a predicate matching rows in the given loads, simple enough for predicate pushdown."""
    return col(timestamp_col).isin([moment(load) for load in loads])


def filter_latest_load(df: DataFrame) -> DataFrame:
    """Return the rows from the latest load."""
    return df.filter(in_loads(list(count_rows_by_load(df))[-1:]))


def filter_latest_load_per_hospital(df: DataFrame) -> DataFrame:
    """Return each hospital's rows from the latest load that includes that hospital."""
    latest_loads = df.groupBy("hospital").agg(F.max("load_ts").cast("string")).collect()
    return df.filter(
        any_of(
            (col("hospital") == hospital) & in_loads([load])
            for hospital, load in latest_loads
        )
    )


def load_label() -> Column:
    """Format ``load_ts`` as a path-safe label, such as ``20240331T233000``."""
    return translate(col("load_ts").cast("string"), " -:", "T")


def label_of(load: str) -> str:
    """Convert a load name to the same label that ``load_label`` produces."""
    return load.translate(str.maketrans(" ", "T", "-:"))


def month_label(day: Column | str) -> Column:
    """Format a date or timestamp as a path-safe month label, such as ``202403``, or ``undated`` if null."""
    return coalesce((year(day) * 100 + month(day)).cast("string"), lit("undated"))
