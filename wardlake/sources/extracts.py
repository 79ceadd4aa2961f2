"""Readers for hospital extracts: raw, unified under a common schema, or deduplicated to the latest record."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlake.functions.money import MONEY_TYPE
from wardlake.functions.parsing import parse_amount, parse_date
from wardlake.operators.ranking import max_row_per_group
from wardlake.operators.shaping import union_all
from wardlake.sources.inputs import read_input
from wardlake.sources.schemas import (
    ENCOUNTERS,
    TRANSACTIONS,
    Extract,
    ColumnKind,
    get_entity_extracts,
)
from wardlake.storage.lake import Lake, Source, Table


def read_extract(spark: SparkSession, source: Source, extract: Extract) -> DataFrame:
    """Read all rows of an extract: the source columns as strings, followed by ``hospital`` and ``load_ts``."""
    if isinstance(source, Lake):
        return source.read(f"bronze.{extract.table}")
    return read_raw_extract(spark, source, extract)


def read_raw_extract(
    spark: SparkSession,
    input_dir: str,
    extract: Extract,
    loads: Iterable[str] | None = None,
) -> DataFrame:
    """Read an extract from raw input with the same columns as ``read_extract``, optionally filtered to ``loads``."""
    hospital = (
        lit(extract.hospital).alias("hospital") if extract.hospital else "hospital"
    )
    return read_input(spark, input_dir, extract.table, loads).select(
        *extract.columns, hospital, "load_ts"
    )


def read_entity(spark: SparkSession, source: Source, entity: str) -> DataFrame:
    """Union both hospitals' rows for an entity under the canonical column names, matching columns by position."""
    extracts = get_entity_extracts(entity)
    column_names = [*extracts[0].columns, "hospital", "load_ts"]
    return union_all(
        read_extract(spark, source, extract).toDF(*column_names) for extract in extracts
    )


def read_latest_records(
    spark: SparkSession, source: Source, entity: str, *columns: str
) -> DataFrame:
    """Return the raw ``columns`` of the latest record for each hospital and non-null primary key.

    Ties within a load are broken by taking the greatest row in column order, with nulls lowest. This requires a
    shuffle, unless the source is a lake where ``silver_last_delivered`` has stored the result for the current
    bronze data.
    """
    extract = get_entity_extracts(entity)[0]
    if isinstance(source, Lake):
        latest_table = get_latest_records_table(source, entity)
        if latest_table.notes.get("made_from") == list_bronze_folders(source, entity):
            return latest_table.read().select("hospital", extract.key, *columns)
    df = read_entity(spark, source, entity).filter(col(extract.key).isNotNull())
    latest_df = max_row_per_group(
        df, [extract.key, "hospital"], ["load_ts", *extract.values_through(*columns)]
    )
    return latest_df.select("hospital", extract.key, *columns)


def get_latest_records_table(lake: Lake, entity: str) -> Table:
    """Return the silver table that stores an entity's latest record per key."""
    return lake.table(f"silver.{entity}_last_delivered")


def list_bronze_folders(lake: Lake, entity: str) -> list[str]:
    """List an entity's bronze data folders. The list changes if and only if rows are written."""
    tables = [
        lake.table(f"bronze.{extract.table}") for extract in get_entity_extracts(entity)
    ]
    return sorted(folder for table in tables for folder in table.parts.values())


def read_charges(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Return ``hospital``, ``transactionid`` and the typed ``columns`` of the latest record for each charge."""
    return parse_typed_columns(
        read_latest_records(spark, source, "transactions", *columns), TRANSACTIONS
    )


def read_encounters(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Return ``hospital``, ``encounterid`` and the typed ``columns`` of the latest record for each encounter."""
    return parse_typed_columns(
        read_latest_records(spark, source, "encounters", *columns), ENCOUNTERS
    )


def parse_typed_columns(
    df: DataFrame, extract: Extract, amount_type: str = MONEY_TYPE
) -> DataFrame:
    """Parse the extract's date and amount columns present in ``df``. Codes stay strings to preserve leading zeros."""
    kinds = {name: extract.columns.get(name) for name in df.columns}
    dates = {
        name: parse_date(name)
        for name, kind in kinds.items()
        if kind is ColumnKind.DATE
    }
    amounts = {
        name: parse_amount(name, amount_type)
        for name, kind in kinds.items()
        if kind is ColumnKind.AMOUNT
    }
    return df.withColumns(dates | amounts)
