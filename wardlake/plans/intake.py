"""Extract data from the hospital databases into the landing zone."""

from collections.abc import Callable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wardlake.functions.money import MONEY_TYPE
from wardlake.functions.parsing import moment
from wardlake.operators.loads import in_loads, format_load_name
from wardlake.operators.shaping import union_all
from wardlake.session import run_concurrently
from wardlake.sources.landing import (
    list_landed_loads,
    get_load_folder,
    read_landed,
    write_landed,
)
from wardlake.sources.schemas import EXTRACTS, Extract, ColumnKind

Database = Callable[[Extract, date | None], DataFrame]
"""A reader for the rows of a hospital table that may have changed since a date, such as ``JdbcDatabase.read``."""


def extract_to_landing(
    spark: SparkSession,
    databases: Mapping[str, Database],
    landing_dir: str,
    run_time: str,
    *,
    full: bool = False
) -> DataFrame:
    """Extract the five entities from both hospital databases into the landing zone as the load ``run_time``.

    Entities with a watermark column are extracted incrementally from their last landed load, unless ``full`` is
    set. Watermarks have daily granularity, so the day of that load is extracted again: silver skips rows it
    already has, whereas a missed row would be lost. A load that has already landed is rejected.

    Returns the load's landed file and row counts for each entity and hospital that has rows.
    """
    load = format_load_name(run_time)

    def land_extract(extract: Extract) -> DataFrame:
        is_incremental = extract.watermark and not full
        last_load = (
            max(list_landed_loads(spark, landing_dir, extract.table), default=None)
            if is_incremental
            else None
        )
        start_date = last_load and datetime.fromisoformat(last_load).date()
        df = union_all(
            _cast_to_strings(databases[name](extract, start_date), extract, name)
            for name in extract.hospitals
        )
        write_landed(df, get_load_folder(landing_dir, extract.table, load))
        landed_df = read_landed(spark.read, landing_dir, extract.table).filter(
            in_loads([load])
        )
        return landed_df.select(
            lit(extract.entity).alias("tablename"),
            "hospital",
            "load_ts",
            lit("incremental" if last_load else "full").alias("load_type"),
            moment(last_load).alias("watermark"),
            col("_metadata.file_path"),
        )

    landed_df = union_all(run_concurrently(spark, land_extract, EXTRACTS))
    file_counts_df = landed_df.groupBy(*landed_df.columns).count()
    return file_counts_df.groupBy(*landed_df.drop("file_path").columns).agg(
        count("*").alias("files"), F.sum("count").alias("rows_extracted")
    )


def _cast_to_strings(df: DataFrame, extract: Extract, hospital: str) -> DataFrame:
    """Cast the extract's columns to strings and add the hospital column.

    Amounts are floats in the source. Casting to decimal first rounds to the cent and avoids scientific notation.
    """

    def cast_to_string(name: str) -> Column:
        value = (
            col(name).cast(MONEY_TYPE)
            if extract.columns[name] is ColumnKind.AMOUNT
            else col(name)
        )
        return value.cast("string").alias(name)

    return df.select(
        *map(cast_to_string, extract.columns), lit(hospital).alias("hospital")
    )
