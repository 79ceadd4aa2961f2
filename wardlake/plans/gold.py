"""Gold layer: the star schema for analysts, built from current, non-quarantined silver rows.

Each job overwrites its table atomically, so readers never see a truncated or partially written table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat, floor, lit, sha2, when, year

from wardlake.functions.people import gender_code
from wardlake.operators.joins import lookup
from wardlake.plans import silver, star
from wardlake.plans.loading import (
    DEFAULT_RUN_TIME,
    get_applied_loads,
    resolve_upstream_table,
)
from wardlake.storage.lake import Lake, Source
from wardlake.storage.scratch import materialize


def gold_dim_patient(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish the patient dimension. If a key has multiple current rows, all are retained."""
    lake = lake or Lake.scratch(spark)
    patients_df = resolve_upstream_table(
        silver.silver_patients, "silver.patients", spark, source, lake
    )
    return lake.table("gold.dim_patient").replace(star.dim_patient(patients_df))


def gold_dim_provider(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish the provider dimension, with foreign keys to the department dimension."""
    lake = lake or Lake.scratch(spark)
    providers_df = resolve_upstream_table(
        silver.silver_providers, "silver.providers", spark, source, lake
    )
    return lake.table("gold.dim_provider").replace(star.dim_provider(providers_df))


def gold_dim_department(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish the deduplicated department dimension."""
    lake = lake or Lake.scratch(spark)
    departments_df = resolve_upstream_table(
        silver.silver_departments, "silver.departments", spark, source, lake
    )
    return lake.table("gold.dim_department").replace(
        star.dim_department(departments_df)
    )


def gold_dim_cpt_code(
    spark: SparkSession,
    source: Source,
    lake: Lake | None = None,
    *,
    run_time: str = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the CPT procedure code dimension, including retired codes."""
    lake = lake or Lake.scratch(spark)
    cpt_df = resolve_upstream_table(
        silver.silver_cpt_codes,
        "silver.cpt_codes",
        spark,
        source,
        lake,
        run_time=run_time,
    )
    return lake.table("gold.dim_cpt_code").replace(
        star.with_refreshed_at(star.dim_cpt_code(cpt_df), run_time)
    )


def gold_dim_icd(
    spark: SparkSession,
    source: Source,
    lake: Lake | None = None,
    *,
    run_time: str = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the ICD diagnosis code dimension, excluding codes expired by a description change."""
    lake = lake or Lake.scratch(spark)
    icd_df = resolve_upstream_table(
        silver.silver_icd_codes, "silver.icd_codes", spark, source, lake
    )
    return lake.table("gold.dim_icd").replace(
        star.with_refreshed_at(star.dim_icd(icd_df), run_time)
    )


def gold_dim_npi(
    spark: SparkSession,
    source: Source,
    lake: Lake | None = None,
    *,
    run_time: str = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the NPI provider registry dimension."""
    lake = lake or Lake.scratch(spark)
    npi_df = resolve_upstream_table(
        silver.silver_npi_extract, "silver.npi_extract", spark, source, lake
    )
    return lake.table("gold.dim_npi").replace(
        star.with_refreshed_at(star.dim_npi(npi_df), run_time)
    )


def gold_fact_transactions(
    spark: SparkSession,
    source: Source,
    lake: Lake | None = None,
    *,
    run_time: str = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the transaction fact table. Foreign keys are validated separately by ``star_orphan_keys``."""
    lake = lake or Lake.scratch(spark)
    versions_df = resolve_upstream_table(
        silver.silver_transactions, "silver.transactions", spark, source, lake
    )
    history_table = (source if isinstance(source, Lake) else lake).table(
        "silver.transactions"
    )
    fact_df = star.with_refreshed_at(star.fact_transactions(versions_df), run_time)
    return lake.table("gold.fact_transactions").replace(
        fact_df, loads=get_applied_loads(history_table)
    )


def gold_dim_patient_masked(
    spark: SparkSession,
    source: Source,
    lake: Lake | None = None,
    *,
    salt: str = "demo",
    min_group: int = 5,
) -> DataFrame:
    """Publish a masked patient dimension without names, identifying numbers, addresses or exact birth dates.

    The key is replaced with a salted hash; pass a secret ``salt`` outside of demos. Gender and birth decade
    are suppressed when fewer than ``min_group`` patients in a hospital share the combination. The table is in a
    separate schema so that access can be granted independently of gold.
    """
    patients_df = star.read_gold(spark, source, "dim_patient")
    token = sha2(concat(lit(f"{salt}|"), "patient_key"), 256).alias("patient_token")
    gender = gender_code("gender").alias("gender_code")
    decade = (floor(year("dob") / 10) * 10).cast("int").alias("birth_decade")
    generalized_df = materialize(
        patients_df.select(token, "datasource", gender, decade).distinct()
    )

    quasi_identifiers = ["gender_code", "birth_decade"]
    group_sizes_df = generalized_df.groupBy("datasource", *quasi_identifiers).count()
    groups_df = group_sizes_df.select(
        "datasource", *quasi_identifiers, (col("count") < min_group).alias("suppressed")
    )
    # Safe to broadcast: two hospitals, three gender codes and four-digit years yield at most 6,000 groups.
    flagged_df = lookup(
        generalized_df, broadcast(groups_df), ["datasource", *quasi_identifiers]
    )
    masked_df = flagged_df.withColumns(
        {name: when(~col("suppressed"), col(name)) for name in quasi_identifiers}
    )
    return (
        (lake or Lake.scratch(spark))
        .table("masked.dim_patient")
        .replace(masked_df.distinct())
    )
