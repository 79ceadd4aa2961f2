"""JDBC reader for the hospitals' EMR databases."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlake.functions.parsing import day
from wardlake.sources.schemas import Extract


def changed_since(extract: Extract, since: date | None) -> Column:
    """Build a predicate for rows modified on or after ``since``. Rows with a null watermark always match."""
    if since is None:
        return lit(True)
    watermark = col(extract.watermark)
    return watermark.isNull() | (watermark >= day(since))


@dataclass(frozen=True)
class JdbcDatabase:
    """A hospital's source database. ``options``, such as credentials, are passed through to Spark's JDBC reader."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str = "dbo"
    connections: int = 16

    def read(self, extract: Extract, since: date | None = None) -> DataFrame:
        """Read an entity with its database types, pushing down the optional ``changed_since`` filter.

        An entity with a watermark column is read in parallel, in up to ``connections`` range partitions on that
        column. The partition bounds are computed in the database by a single-row query.
        """
        table = f"{self.schema}.{extract.entity}"
        watermark_column = extract.watermark
        partition_options = {}
        if watermark_column:
            lower_bound, upper_bound = self._load(
                query=f"SELECT MIN({watermark_column}) AS lo, MAX({watermark_column}) AS hi FROM {table}"
            ).first()
            if (
                lower_bound is not None
                and (lower_bound := max(lower_bound, since or lower_bound))
                < upper_bound
            ):
                bounds = {
                    "lowerBound": str(lower_bound),
                    "upperBound": str(upper_bound),
                }
                partition_options = {
                    "partitionColumn": watermark_column,
                    "numPartitions": self.connections,
                } | bounds
        return self._load(dbtable=table, **partition_options).filter(
            changed_since(extract, since)
        )

    def _load(self, **options) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self.options, **options)
            .load(url=self.url)
        )
