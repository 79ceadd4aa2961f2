"""Readers for the raw tables in an input directory.

Each table is either ``<table>.parquet`` (a single file or a folder of files) or a ``<table>`` folder of landed
files in their original format (see ``landing``).
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit

from wardlake.operators.loads import in_loads
from wardlake.operators.shaping import union_all
from wardlake.sources.landing import list_landed_files, read_landed, read_landed_loads
from wardlake.sources.schemas import INPUT_TABLES, to_ddl
from wardlake.storage.files import Folder


def read_input(
    spark: SparkSession, input_dir: str, table: str, loads: Iterable[str] | None = None
) -> DataFrame:
    """Read an input table with its declared schema, optionally filtered to ``loads``."""
    load_filter = lit(True) if loads is None else in_loads(loads)
    if is_landed(spark, input_dir, table):
        return read_landed_loads(spark, input_dir, table, load_filter)
    return (
        spark.read.schema(to_ddl(INPUT_TABLES[table]))
        .parquet(f"{input_dir}/{table}.parquet")
        .filter(load_filter)
    )


def get_load_sizes(
    spark: SparkSession, input_dir: str, *tables: str, by: Iterable[str] = ()
) -> dict[str, int]:
    """Return the size of each load in ``tables`` without parsing it: rows for Parquet, bytes for landed files.

    Each key is the load name followed by the values of the ``by`` columns, separated by slashes.
    """

    def read_sizes(table: str) -> DataFrame:
        if is_landed(spark, input_dir, table):
            return list_landed_files(spark, input_dir, table).select(
                "load_ts", *by, "length"
            )
        return read_input(spark, input_dir, table).select(
            "load_ts", *by, lit(1).alias("length")
        )

    sizes_df = (
        union_all(map(read_sizes, tables))
        .groupBy("load_ts", *by)
        .agg(F.sum("length").alias("size"))
    )
    return dict(
        sorted(sizes_df.select(concat_ws("/", "load_ts", *by), "size").collect())
    )


def stream_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read an input table as a file stream. Pass each micro-batch of text lines to ``with_line_numbers``."""
    if is_landed(spark, input_dir, table):
        return read_landed(spark.readStream, input_dir, table)
    # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
    return spark.readStream.schema(to_ddl(INPUT_TABLES[table])).parquet(
        f"{input_dir}/{{{table}}}.parquet"
    )


def is_landed(spark: SparkSession, input_dir: str, table: str) -> bool:
    """Return whether a table is stored as landed files rather than Parquet."""
    return (
        Folder(spark, f"{input_dir}/{table}").exists
        and not Folder(spark, f"{input_dir}/{table}.parquet").exists
    )


def validate_columns(spark: SparkSession, input_dir: str, table: str) -> None:
    """Raise if a table's columns differ from the declared schema, since a missing column would be read as null.

    Landed CSV files are skipped because each header is validated when its file is read.
    """
    if is_landed(spark, input_dir, table):
        return
    df = spark.read.option("mergeSchema", True).parquet(f"{input_dir}/{table}.parquet")
    actual = {name.lower() for name in df.columns}
    expected = set(INPUT_TABLES[table])
    if actual != expected:
        raise ValueError(
            f"{table} lacks {sorted(expected - actual)} and has extra {sorted(actual - expected)}"
        )
