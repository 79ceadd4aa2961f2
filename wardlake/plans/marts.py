"""Additional gold tables: encounter and claim facts, and a crosswalk to the code dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lit,
    ltrim,
    translate,
    upper,
    when,
)

from wardlake.functions.keys import cpt_code, datasource, global_key, provider_key
from wardlake.functions.money import as_money, total
from wardlake.operators.joins import lookup
from wardlake.operators.shaping import union_all
from wardlake.plans import star
from wardlake.plans.loading import DEFAULT_RUN_TIME
from wardlake.sources.claims import read_claims
from wardlake.storage.lake import Lake, Source
from wardlake.storage.scratch import materialize

_CODE_COLUMNS = ("procedurecode", "icdcode")


def gold_fact_encounters(
    spark: SparkSession,
    source: Source,
    lake: Lake | None = None,
    *,
    run_time: str = DEFAULT_RUN_TIME
) -> DataFrame:
    """Publish current, non-quarantined encounters as a fact table sharing the transaction fact's dimensions.

    Unlike the transaction fact, it includes unbilled encounters.
    """
    current_df = star.read_silver(spark, source, "encounters").filter(
        "is_current AND NOT is_quarantined"
    )
    fact_df = current_df.select(
        "encounterid",
        "src_encounterid",
        global_key("patientid").alias("fk_patientid"),
        provider_key("providerid").alias("fk_providerid"),
        global_key("departmentid").alias("fk_deptid"),
        cpt_code("procedurecode").alias("cpt_code"),
        "encounterdate",
        "encountertype",
        "datasource",
    )
    return (
        (lake or Lake.scratch(spark))
        .table("gold.fact_encounters")
        .replace(star.with_refreshed_at(fact_df, run_time))
    )


def gold_fact_claims(
    spark: SparkSession,
    source: Source,
    lake: Lake | None = None,
    *,
    run_time: str = DEFAULT_RUN_TIME
) -> DataFrame:
    """Publish one row per claim, with milestone dates from service to decision and star schema foreign keys.

    Claim files use different hospital identifiers, so these are mapped to the extracts' ``datasource`` values.
    """
    claims_df = read_claims(spark, source).withColumnRenamed("datasource", "hospital")
    fact_df = claims_df.withColumn("datasource", datasource()).select(
        global_key("claim_id").alias("claim_key"),
        col("claim_id").alias("claimid"),
        global_key("original_claim_id").alias("replaces_claim_key"),
        global_key("encounter_id").alias("fk_encounterid"),
        global_key("patient_id").alias("fk_patientid"),
        col("payor_id").alias("payorid"),
        cpt_code("procedure_code").alias("cpt_code"),
        "service_date",
        "claim_date",
        "outcome",
        "decided_on",
        datediff("claim_date", "service_date").alias("days_to_file"),
        datediff("decided_on", "claim_date").alias("days_to_decide"),
        col("claim_amount").cast("double"),
        col("paid_amount").cast("double"),
        "denial_reason",
        "datasource",
    )
    return (
        (lake or Lake.scratch(spark))
        .table("gold.fact_claims")
        .replace(star.with_refreshed_at(fact_df, run_time))
    )


def gold_code_crosswalk(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Publish a mapping from each billed procedure and diagnosis code to its dimension code.

    The fact table stores codes as entered, so those in lowercase or missing leading zeros or the decimal point
    fail to join to a dimension. ``verdict`` is 'exact' for an exact match, 'respelled' if exactly one code matches
    after normalization, 'ambiguous' if several do, and 'unknown' otherwise. ``code`` is null for the last two.
    """
    gold_tables = star.read_star_schema(spark, source, _CODE_COLUMNS)
    billed_df = (
        gold_tables["fact_transactions"]
        .unpivot(["amount"], list(_CODE_COLUMNS), "fk_column", "billed_code")
        .filter(col("billed_code").isNotNull())
        .groupBy("fk_column", "billed_code")
        .agg(
            count("*").alias("charge_lines"), total(as_money("amount")).alias("charged")
        )
        .withColumn("spelling", _normalize_code("billed_code"))
    )
    codes_df = materialize(
        union_all(
            star.get_dimension_keys(gold_tables, column) for column in _CODE_COLUMNS
        ).distinct()
    )
    exact_df = codes_df.toDF("fk_column", "billed_code").withColumn(
        "is_exact", lit(True)
    )
    normalized_df = codes_df.groupBy(
        "fk_column", _normalize_code("fk_value").alias("spelling")
    ).agg(count("*").alias("candidates"), F.min("fk_value").alias("candidate"))
    joined_df = lookup(
        lookup(billed_df, exact_df, ["billed_code", "fk_column"]),
        normalized_df,
        ["spelling", "fk_column"],
    )

    is_exact = col("is_exact")
    num_candidates = col("candidates")
    match_type = (
        when(is_exact, "exact")
        .when(num_candidates == 1, "respelled")
        .when(num_candidates > 1, "ambiguous")
    )
    crosswalk_df = joined_df.select(
        "fk_column",
        "billed_code",
        when(is_exact, col("billed_code"))
        .when(num_candidates == 1, col("candidate"))
        .alias("code"),
        match_type.otherwise("unknown").alias("verdict"),
        "charge_lines",
        "charged",
    )
    return (
        (lake or Lake.scratch(spark)).table("gold.code_crosswalk").replace(crosswalk_df)
    )


def _normalize_code(name: str) -> Column:
    """Uppercase a code and strip spaces, periods and leading zeros."""
    return ltrim(translate(upper(name), " .", ""), lit("0"))
