"""Claim reports: denials, status durations, resubmissions and reconciliation with the hospital ledgers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    lower,
    struct,
    trunc,
    when,
    zeroifnull,
)

from wardlake.functions.money import exact_sum, safe_divide, total
from wardlake.functions.parsing import day, parse_date
from wardlake.operators.hierarchy import find_chain_roots
from wardlake.operators.joins import lookup
from wardlake.sources.claims import (
    FINAL_STATUSES,
    read_claim_records,
    read_claims,
    status_rank,
)
from wardlake.sources.extracts import read_charges
from wardlake.storage.lake import Source
from wardlake.storage.scratch import materialize


def claim_denial_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Report the denial rate, denied amount and top denial reason by payor and filing month.

    The rate's denominator includes only adjudicated (paid or denied) claims.
    """
    group_keys = ["payor_id", "claim_month"]
    is_denied = col("outcome") == "denied"
    claims = read_claims(spark, source).withColumn(
        "claim_month", trunc("claim_date", "month")
    )
    reason_totals = claims.groupBy(
        *group_keys, when(is_denied, col("denial_reason")).alias("reason")
    ).agg(
        count("*").alias("claims"),
        count_if(is_denied).alias("denied"),
        count_if(col("outcome") == "paid").alias("paid"),
        F.sum(when(is_denied, col("claim_amount"))).alias("amount"),
    )
    reason_sort_key = when(col("reason").isNotNull(), struct(-col("denied"), "reason"))
    return reason_totals.groupBy(*group_keys).agg(
        F.sum("claims").alias("claim_count"),
        F.sum("denied").alias("denied_claims"),
        F.sum("paid").alias("paid_claims"),
        safe_divide(F.sum("denied"), F.sum("denied") + F.sum("paid")).alias(
            "denial_rate"
        ),
        total("amount").alias("denied_amount"),
        F.min(reason_sort_key)["reason"].alias("top_reason"),
    )


def claim_status_durations(
    spark: SparkSession, source: Source, *, report_date: str = "2024-12-31"
) -> DataFrame:
    """Report the count and duration in days of each claim status transition, by hospital.

    Claims still open on the report date have a null next status and are measured up to that date, which
    exposes backlogs. Records dated after the report date are excluded. Same-day statuses are ordered from
    least to most advanced.
    """
    claim_keys = ["Claim_ID", "datasource"]
    status = lower("Claim_Status")
    records = read_claim_records(spark, source).select(
        *claim_keys,
        parse_date("Status_Date").alias("since"),
        status_rank(status).alias("progress"),
        status.alias("status"),
    )
    # Deduplicate to one row per claim, date and status so redeliveries do not inflate the window partitions below.
    daily_statuses = (
        records.dropna().filter(col("since") <= day(report_date)).distinct()
    )

    claim_window = Window.partitionBy(*claim_keys).orderBy(
        "since", "progress", "status"
    )
    status_changes = daily_statuses.withColumn(
        "is_new", ~col("status").eqNullSafe(lag("status").over(claim_window))
    ).filter("is_new")
    end_date = coalesce(lead("since").over(claim_window), day(report_date))
    transitions = status_changes.withColumns(
        {
            "next_status": lead("status").over(claim_window),
            "days": datediff(end_date, "since"),
        }
    )
    durations = transitions.filter(
        col("next_status").isNotNull() | ~col("status").isin(*FINAL_STATUSES)
    )
    return durations.groupBy(
        col("datasource").alias("hospital"), "status", "next_status"
    ).agg(
        count("*").alias("stays"),
        avg("days").alias("mean_days"),
        F.max("days").alias("longest_days"),
    )


def claim_resubmission_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace every claim back to its first submission, with the attempt number and days elapsed.

    A claim that replaces an unknown claim counts as a first submission. If the chain contains a cycle,
    ``in_loop`` is true and ``first_claim_id`` is null.
    """
    filed_claims = read_claims(spark, source).select(
        "datasource", "claim_id", "original_claim_id", "claim_date"
    )
    claims = materialize(
        filed_claims.toDF("datasource", "node", "parent", "claim_date")
    )
    claim_dates = claims.drop("parent")
    resubmissions = claims.filter(col("parent").isNotNull())
    edges = lookup(
        resubmissions,
        claim_dates.withColumnRenamed("node", "parent"),
        ["parent", "datasource"],
        "left_semi",
    )

    roots = find_chain_roots(edges, scope=["datasource"]).withColumn(
        "in_loop", col("root").isNull()
    )
    chains = lookup(
        roots,
        claim_dates.toDF("datasource", "root", "first_date"),
        ["root", "datasource"],
    )
    is_first = col("in_loop").isNull()
    first_date = when(is_first, col("claim_date")).otherwise(col("first_date"))
    return lookup(claim_dates, chains, ["node", "datasource"]).select(
        "datasource",
        col("node").alias("claim_id"),
        when(is_first, col("node")).otherwise(col("root")).alias("first_claim_id"),
        when(is_first, 1).otherwise(col("links") + 1).cast("int").alias("attempt_no"),
        datediff("claim_date", first_date).alias("days_since_first"),
        coalesce("in_loop", lit(False)).alias("in_loop"),
    )


def claims_ledger_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the amount of each original claim with its charge lines in the hospital ledger.

    ``verdict`` is 'not_filed', 'no_charges', 'no_amount', 'balanced' (equal to the cent) or 'differs'.
    """
    original_claims = read_claims(spark, source).filter(
        col("original_claim_id").isNull()
    )
    filed_claims = original_claims.select(
        "claim_id", "datasource", "claim_amount", lit(True)
    )
    ledger = (
        read_charges(spark, source, "claimid", "amount")
        .filter(col("claimid").isNotNull())
        .groupBy("claimid", "hospital")
        .agg(count("*").alias("charge_lines"), exact_sum("amount").alias("charged"))
    )
    match_status = (
        when(col("filed").isNull(), "not_filed")
        .when(col("charge_lines").isNull(), "no_charges")
        .when(col("claimed").isNull(), "no_amount")
        .when(col("claimed") == col("charged"), "balanced")
        .otherwise("differs")
    )
    joined = filed_claims.toDF("claimid", "hospital", "claimed", "filed").join(
        ledger, ["claimid", "hospital"], "full"
    )
    return joined.select(
        "hospital",
        "claimid",
        col("claimed").cast("double"),
        zeroifnull("charge_lines").alias("charge_lines"),
        zeroifnull("charged").cast("double").alias("charged"),
        match_status.alias("verdict"),
    )
