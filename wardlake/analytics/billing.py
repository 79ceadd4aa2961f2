"""Billing integrity reports: price outliers, duplicate charges, unbilled encounters and audit samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, floor, least, lit, sha2, when

from wardlake.functions.money import safe_divide, total
from wardlake.operators.joins import lookup
from wardlake.operators.ranking import top_n_per_group
from wardlake.operators.running import with_running_total
from wardlake.sources.extracts import read_charges, read_encounters
from wardlake.storage.lake import Source
from wardlake.storage.scratch import materialize

# Prices are ranked in buckets of this width, so a single task sorts at most 100,000 distinct amounts.
_PRICE_BUCKET_WIDTH = 1_000


def charge_price_outliers(
    spark: SparkSession, source: Source, *, min_peers: int = 20, factor: int = 3
) -> DataFrame:
    """Flag charges above ``factor`` times, or below ``1 / factor`` of, the hospital's median for the procedure.

    The median is exact. For an even count, the lower of the two middle amounts is used.
    """
    peer_keys = ["procedurecode", "hospital"]
    charges = read_charges(spark, source, "procedurecode", "amount")
    valid_charges = materialize(
        charges.filter(col("procedurecode").isNotNull() & (col("amount") > 0))
    )

    histogram = valid_charges.groupBy(*peer_keys, "amount").count()
    cumulative = with_running_total(
        histogram,
        peer_keys,
        ["amount"],
        "count",
        "reached",
        floor(col("amount") / _PRICE_BUCKET_WIDTH),
    )
    peer_counts = histogram.groupBy(*peer_keys).agg(F.sum("count").alias("peer_count"))
    medians = (
        lookup(
            cumulative,
            peer_counts.filter(col("peer_count") >= min_peers),
            peer_keys,
            "inner",
        )
        .filter(col("reached") * 2 >= col("peer_count"))
        .groupBy(*peer_keys, "peer_count")
        .agg(F.min("amount").alias("median_amount"))
    )

    amount = col("amount")
    median = col("median_amount")
    outliers = lookup(valid_charges, medians, peer_keys, "inner").filter(
        (amount > median * factor) | (amount * factor < median)
    )
    return outliers.select(
        "hospital",
        "transactionid",
        "procedurecode",
        amount.cast("double"),
        median.cast("double"),
        "peer_count",
        safe_divide(amount, median).alias("price_ratio"),
    )


def duplicate_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Find services billed more than once: same patient, date, procedure and amount under different transaction IDs.

    Each duplicate is paired only with the service's first transaction, not with every other duplicate.
    """
    service_cols = ["patientid", "servicedate", "procedurecode", "amount"]
    service_keys = [*service_cols, "hospital"]
    charges = materialize(
        read_charges(spark, source, *service_cols).dropna().filter(col("amount") > 0)
    )
    services = charges.groupBy(*service_keys).agg(
        F.min("transactionid").alias("first_transactionid"),
        count("*").alias("times_billed"),
    )
    return (
        lookup(charges, services.filter(col("times_billed") > 1), service_keys, "inner")
        .filter(col("transactionid") != col("first_transactionid"))
        .withColumn("amount", col("amount").cast("double"))
        .select(
            "hospital",
            "transactionid",
            "first_transactionid",
            *service_cols,
            "times_billed",
        )
    )


def encounter_billing_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile encounters with charges.

    ``gap`` is 'unbilled' for an encounter without charges, 'no_encounter' for charges without an encounter,
    or 'patient_mismatch' when a charge's patient differs from the encounter's.
    """
    join_keys = ["hospital", "encounterid"]
    encounters = read_encounters(
        spark, source, "patientid", "encounterdate"
    ).withColumn("known", lit(True))
    charge_totals = (
        read_charges(spark, source, "encounterid", "patientid", "amount")
        .filter(col("encounterid").isNotNull())
        .groupBy("encounterid", "hospital")
        .agg(
            count("*").alias("charge_lines"),
            total("amount").alias("charged"),
            F.min("patientid").alias("smallest_patient"),
            F.max("patientid").alias("greatest_patient"),
        )
    )
    patient_id = col("patientid")
    gap_type = (
        when(col("charge_lines").isNull(), "unbilled")
        .when(col("known").isNull(), "no_encounter")
        .when(
            (patient_id != col("smallest_patient"))
            | (patient_id != col("greatest_patient")),
            "patient_mismatch",
        )
    )
    joined = encounters.join(charge_totals, join_keys, "full")
    classified = joined.select(
        *join_keys, gap_type.alias("gap"), "encounterdate", "charge_lines", "charged"
    )
    return classified.filter(col("gap").isNotNull()).fillna(0)


def billing_audit_sample(
    spark: SparkSession, source: Source, *, seed: str = "audit", size: int = 30
) -> DataFrame:
    """Draw a deterministic stratified sample of up to ``size`` charges per hospital and payor.

    Selects the charges with the smallest hashes of seed and ID, so an auditor can reproduce the sample. The
    sample weights sum to the total number of charges.
    """
    stratum_keys = ["payorid", "hospital"]
    charges = materialize(read_charges(spark, source, "payorid", "amount"))
    sample_hash = sha2(concat_ws("|", lit(seed), "hospital", "transactionid"), 256)
    sampled = top_n_per_group(
        charges, stratum_keys, [sample_hash], size, "draw"
    ).withColumn("amount", col("amount").cast("double"))
    stratum_sizes = charges.groupBy(*stratum_keys).agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return lookup(
        sampled.drop("draw"), stratum_sizes, stratum_keys, "inner", match_nulls=True
    ).withColumn("sample_weight", weight)
