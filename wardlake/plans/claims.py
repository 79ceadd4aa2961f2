"""Silver claim history, with one version for each status a claim has had."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, lower, row_number

from wardlake.functions.keys import DATASOURCES, global_key
from wardlake.functions.logic import map_lookup
from wardlake.functions.parsing import parse_amount, parse_date
from wardlake.operators.shaping import rebalance_for_write
from wardlake.plans.bronze import bronze_claims
from wardlake.plans.loading import (
    upsert_aggregates,
    pending_loads,
    resolve_upstream_table,
)
from wardlake.sources.claims import status_rank
from wardlake.storage.lake import Lake, Source

_VERSION_KEY = [
    "claimid",
    "src_claimid",
    "datasource",
    "claimstatus",
    "statusdate",
    "is_quarantined",
]


def silver_claims(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Deduplicate claim records into one typed version per claim, status and status date.

    Versions are numbered by status rank and then by date, so a late or repeated open status never supersedes a
    decision. When duplicates conflict, each column takes its maximum value. Records with no claim ID, or from a
    file that identifies no hospital, are quarantined and never merged.
    """
    lake = lake or Lake.scratch(spark)
    table = lake.table("silver.claims")
    versions_df = _to_claim_versions(
        resolve_upstream_table(bronze_claims, "bronze.claims", spark, source, lake)
    )
    pending = pending_loads(table, versions_df, any_order=True)
    if table.exists and not pending:
        return table.read()
    return upsert_aggregates(
        table, versions_df, pending, ["claimid"], _merge_duplicate_versions
    )


def _to_claim_versions(bronze_df: DataFrame) -> DataFrame:
    """Map bronze records to the silver schema, initialising each as its claim's first and current version."""
    claimid = global_key("Claim_ID")
    return bronze_df.withColumn(
        "datasource", map_lookup(col("datasource"), DATASOURCES)
    ).select(
        claimid.alias("claimid"),
        col("Claim_ID").alias("src_claimid"),
        lit(1).alias("version_no"),
        lower("Claim_Status").alias("claimstatus"),
        parse_date("Status_Date").alias("statusdate"),
        col("Original_Claim_ID").alias("original_claimid"),
        col("Encounter_ID").alias("encounterid"),
        col("Patient_ID").alias("patientid"),
        col("Payor_ID").alias("payorid"),
        col("Procedure_Code").alias("procedurecode"),
        parse_date("Service_Date").alias("servicedate"),
        parse_date("Claim_Date").alias("claimdate"),
        parse_amount("Claim_Amount", "double").alias("claimamount"),
        parse_amount("Paid_Amount", "double").alias("paidamount"),
        col("Denial_Reason").alias("denial_reason"),
        col("Payor_Note").alias("payor_note"),
        "datasource",
        claimid.isNull().alias("is_quarantined"),
        lit(True).alias("is_current"),
        col("load_ts").alias("first_load_ts"),
        lit(1).cast("bigint").alias("deliveries"),
        "load_ts",
    )


def _merge_duplicate_versions(versions: DataFrame) -> DataFrame:
    """Merge duplicate versions and renumber them. The window sees one row per status and date, not every record."""
    versions = versions.drop("load_ts")
    attribute_cols = versions.drop(
        *_VERSION_KEY, "version_no", "is_current", "first_load_ts", "deliveries"
    ).columns
    merged_df = (
        versions.filter(~col("is_quarantined"))
        .groupBy(*_VERSION_KEY)
        .agg(
            *(F.max(name).alias(name) for name in attribute_cols),
            F.min("first_load_ts").alias("first_load_ts"),
            F.sum("deliveries").alias("deliveries"),
        )
    )
    claim_window = Window.partitionBy("claimid").orderBy(
        status_rank(col("claimstatus")), "claimstatus", "statusdate"
    )
    version_cols = {
        "version_no": row_number().over(claim_window),
        "is_current": lead("claimid").over(claim_window).isNull(),
    }
    return rebalance_for_write(versions.filter("is_quarantined")).unionByName(
        merged_df.withColumns(version_cols)
    )
