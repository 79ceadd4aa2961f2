"""Register Parquet folders in the Spark catalog so that they can be queried by name in SQL."""

from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wardlake.functions.quoting import quote_identifier, literal

_MANAGED_ENTRY_COMMENT = "Published by wardlake"
_LAYER_DESCRIPTIONS = {
    "bronze": "Everything that was delivered, unchanged",
    "silver": "Typed and flagged rows of both hospitals, with their history",
    "gold": "The star schema of current, clean rows",
    "audit": "What was loaded when, and what was odd about it",
}


def create_schema(spark: SparkSession, name: str, layer: str, location: str) -> None:
    """Create the catalog schema for a layer if it does not exist."""
    comment = (
        f"COMMENT {literal(_LAYER_DESCRIPTIONS[layer])}"
        if layer in _LAYER_DESCRIPTIONS
        else ""
    )
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(name)} {comment} LOCATION {literal(location)}"
    )


def drop_schemas(spark: SparkSession, prefix: str) -> None:
    """Drop all schemas that start with ``prefix``, which must be unique to one scratch lake."""
    for (name,) in spark.sql(f"SHOW SCHEMAS LIKE {literal(prefix + '*')}").collect():
        spark.sql(f"DROP SCHEMA {quote_identifier(name)} CASCADE")


def register(
    spark: SparkSession, schema: str, name: str, columns: StructType, location: str
) -> None:
    """Create or update an external table to point at ``location``, which may be a glob of folders.

    Raises ``ValueError`` if the table already exists and was not created by wardlake.
    """
    table = f"{quote_identifier(schema)}.{quote_identifier(name)}"
    if not spark.catalog.tableExists(table):
        comment = f"COMMENT {literal(_MANAGED_ENTRY_COMMENT)}"
        spark.sql(
            f"CREATE TABLE {table} ({columns.toDDL()}) USING parquet {comment} LOCATION {literal(location)}"
        )
        return
    entry = spark.catalog.getTable(table)
    if entry.description != _MANAGED_ENTRY_COMMENT or entry.tableType != "EXTERNAL":
        raise ValueError(
            f"the catalog already has {table}, and it is not the lake's; give the lake a catalog prefix"
        )
    _alter_table_location(spark, table, columns, location)


def build_folder_glob(folders: Iterable[tuple[str, str]]) -> str:
    """Build a glob matching the given folders, each a pair of write ID and path suffix.

    Metastores limit a location to a few thousand characters, so consecutive IDs are compressed into ranges.
    """
    ids_by_suffix = defaultdict(set)
    for write_id, suffix in folders:
        ids_by_suffix[suffix].add(write_id)
    return _glob_alternation(
        [
            _build_name_glob(ids) + suffix
            for suffix, ids in sorted(ids_by_suffix.items())
        ]
    )


def _build_name_glob(names: Collection[str]) -> str:
    """Build a glob matching exactly ``names``. Leading characters with the same suffixes share a character class."""
    chars_by_suffix = defaultdict(str)
    for first_char in sorted({name[0] for name in names if name}):
        chars_by_suffix[
            _build_name_glob(
                {name[1:] for name in names if name.startswith(first_char)}
            )
        ] += first_char
    patterns = [
        (f"[{chars}]" if len(chars) > 1 else chars) + suffix
        for suffix, chars in chars_by_suffix.items()
    ]
    return _glob_alternation([""] * ("" in names) + patterns).replace(
        "[0123456789]", "[0-9]"
    )


def _glob_alternation(patterns: list[str]) -> str:
    return patterns[0] if len(patterns) == 1 else "{" + ",".join(patterns) + "}"


def _alter_table_location(
    spark: SparkSession, table: str, columns: StructType, location: str
) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION {literal(location)}")
    existing_cols = {name.lower() for name in spark.table(table).columns}
    new_cols = StructType(
        [field for field in columns if field.name.lower() not in existing_cols]
    )
    if new_cols.fields:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({new_cols.toDDL()})")
