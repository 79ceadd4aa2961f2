"""Referential integrity and consistency checks for the gold tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, trim, when

from wardlake.functions.people import normalize_text
from wardlake.operators.joins import lookup
from wardlake.operators.shaping import union_all
from wardlake.plans.star import (
    FOREIGN_KEYS,
    get_dimension_keys,
    read_gold,
    read_star_schema,
)
from wardlake.storage.lake import Source
from wardlake.storage.scratch import materialize


def star_orphan_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List the fact table's foreign key values that do not match exactly one dimension row.

    The ``problem`` is 'missing' for null, 'orphan' for no match and 'ambiguous' for multiple matches. An inner
    join would drop the fact rows in the first two cases and fan them out in the third.
    """
    star_tables = read_star_schema(spark, source)
    fact_keys_df = star_tables["fact_transactions"].unpivot(
        [], list(FOREIGN_KEYS), "fk_column", "fk_value"
    )
    dimension_keys_df = union_all(
        get_dimension_keys(star_tables, column) for column in FOREIGN_KEYS
    )
    all_keys_df = fact_keys_df.withColumn("in_fact", lit(True)).union(
        dimension_keys_df.withColumn("in_fact", lit(False))
    )
    match_count = count_if(~col("in_fact"))
    problem = (
        when(col("fk_value").isNull(), "missing")
        .when(match_count == 0, "orphan")
        .otherwise("ambiguous")
    )
    key_counts_df = all_keys_df.groupBy("fk_column", "fk_value").agg(
        problem.alias("problem"),
        match_count.alias("dimension_rows"),
        count_if("in_fact").alias("fact_rows"),
    )
    return key_counts_df.filter((col("fact_rows") > 0) & (col("dimension_rows") != 1))


def provider_registry_check(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each published provider's NPI and name against the NPI registry.

    The ``verdict`` is 'no_npi', 'not_in_registry', 'verified' or 'name_differs'. ``providers_with_npi`` counts
    the providers that bill under the same NPI.
    """
    providers_df = read_gold(spark, source, "dim_provider").select(
        "datasource",
        "providerid",
        "npi",
        col("npi").cast("string").alias("npi_id"),
        _name("firstname", "lastname"),
    )
    dim_npi_df = read_gold(spark, source, "dim_npi")
    registry_df = materialize(
        dim_npi_df.select("npi_id", _name("first_name", "last_name")).distinct()
    )

    name_matches_df = lookup(
        providers_df, registry_df.withColumn("agrees", lit(True)), ["npi_id", "name"]
    )
    provider_matches_df = name_matches_df.groupBy(
        "datasource", "providerid", "npi", "npi_id"
    ).agg(bool_or("agrees").alias("agrees"))
    registered_npis_df = (
        registry_df.select("npi_id").distinct().withColumn("known", lit(True))
    )
    npi_counts_df = provider_matches_df.groupBy("npi").agg(
        count("*").alias("providers_with_npi")
    )
    verdict = (
        when(col("npi").isNull(), "no_npi")
        .when(col("known").isNull(), "not_in_registry")
        .when(col("agrees"), "verified")
        .otherwise("name_differs")
    )
    enriched_df = lookup(
        lookup(provider_matches_df, registered_npis_df, ["npi_id"]),
        npi_counts_df,
        ["npi"],
    ).fillna({"providers_with_npi": 0})
    return enriched_df.select(
        "datasource",
        "providerid",
        "npi",
        verdict.alias("verdict"),
        "providers_with_npi",
    )


def _name(first_name_col: str, last_name_col: str) -> Column:
    """Return a struct of the normalized first and last name, or null if either is null or empty."""
    full_name = struct(
        normalize_text(first_name_col).alias("first"),
        normalize_text(last_name_col).alias("last"),
    )
    return when(
        (trim(first_name_col) != "") & (trim(last_name_col) != ""), full_name
    ).alias("name")
