"""Care reports: readmissions, episodes of care and handovers between providers.

The shared house account for walk-ins is treated as a regular patient, which skews the patient key. Per-patient
windows therefore run over daily rows, which are bounded in number, or over buckets of the patient's rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    when,
)

from wardlake.functions.money import total
from wardlake.functions.people import normalize_text
from wardlake.operators.graph import page_rank
from wardlake.operators.joins import lookup
from wardlake.operators.running import with_previous_row
from wardlake.sources.extracts import read_charges, read_encounters
from wardlake.storage.lake import Source
from wardlake.storage.scratch import materialize

PATIENT_KEY = ("patientid", "hospital")
PATIENT_DAY_KEY = (*PATIENT_KEY, "encounterdate")
FOLLOW_UP_DAYS = 30


def is_admission() -> Column:
    """Return whether the normalized encounter type is inpatient."""
    return normalize_text("encountertype") == "inpatient"


def read_dated_encounters(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    """Read encounters with a non-null patient ID and encounter date."""
    required_cols = ["patientid", "encounterdate"]
    return read_encounters(spark, source, *required_cols, *columns).dropna(
        subset=required_cols
    )


def with_readmissions(admission_days: DataFrame) -> DataFrame:
    """Add the days to the next admission and a readmission flag. Expects one row per patient and admission date."""
    next_date = lead("encounterdate").over(
        Window.partitionBy(*PATIENT_KEY).orderBy("encounterdate")
    )
    is_readmitted = coalesce(col("days_to_next") <= FOLLOW_UP_DAYS, lit(False))
    return admission_days.withColumn(
        "days_to_next", datediff(next_date, "encounterdate")
    ).withColumn("readmitted", is_readmitted)


def readmissions_30_days(spark: SparkSession, source: Source) -> DataFrame:
    """Flag each inpatient admission that is followed by another within 30 days.

    Same-day admissions do not count as readmissions.
    """
    encounters = read_dated_encounters(spark, source, "encountertype", "departmentid")
    columns = ["hospital", "encounterid", "patientid", "departmentid", "encounterdate"]
    admissions = materialize(encounters.filter(is_admission()).select(*columns))
    return lookup(
        admissions,
        with_readmissions(admissions.select(*PATIENT_DAY_KEY).distinct()),
        PATIENT_DAY_KEY,
    )


def care_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each patient's encounters into episodes of care, with total charges and payments per episode.

    A new episode starts after a gap of more than 30 days between encounters.
    """
    encounter_keys = ["encounterid", "hospital"]
    amount_aggs = [F.sum(name).alias(name) for name in ("amount", "paidamount")]
    charge_totals = (
        read_charges(spark, source, "encounterid", "amount", "paidamount")
        .groupBy(*encounter_keys)
        .agg(*amount_aggs)
    )
    encounter_totals = read_dated_encounters(spark, source).join(
        charge_totals, encounter_keys, "left"
    )
    daily_totals = encounter_totals.groupBy(*PATIENT_KEY, "encounterdate").agg(
        count("*").alias("encounters"), *amount_aggs
    )

    patient_window = Window.partitionBy(*PATIENT_KEY).orderBy("encounterdate")
    gap_days = datediff("encounterdate", lag("encounterdate").over(patient_window))
    sessionized = daily_totals.withColumn("pause", gap_days).withColumn(
        "episode", count_if(col("pause") > FOLLOW_UP_DAYS).over(patient_window)
    )
    episodes = sessionized.groupBy("hospital", "patientid", "episode").agg(
        F.min("encounterdate").alias("start_date"),
        F.max("encounterdate").alias("end_date"),
        F.sum("encounters").alias("encounters"),
        total("amount").alias("charged"),
        total("paidamount").alias("paid"),
    )
    return episodes.drop("episode")


def provider_referral_rank(
    spark: SparkSession, source: Source, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank providers by PageRank in the patient handover graph.

    A handover is two consecutive encounters of a patient, with different providers, within 30 days.
    """
    encounters = read_dated_encounters(spark, source, "providerid").filter(
        col("providerid").isNotNull()
    )
    lagged = with_previous_row(
        encounters, PATIENT_KEY, ["encounterdate", "encounterid"], "previous"
    )
    is_handover = (col("previous.providerid") != col("providerid")) & (
        datediff("encounterdate", "previous.encounterdate") <= FOLLOW_UP_DAYS
    )

    def build_node_id(provider_col: str) -> Column:
        return concat(provider_col, lit("@"), "hospital")

    edge_cols = {
        "source": when(is_handover, build_node_id("previous.providerid")),
        "target": build_node_id("providerid"),
    }
    encounter_counts = materialize(
        lagged.withColumns(edge_cols)
        .groupBy("hospital", "providerid", *edge_cols)
        .count()
    )
    handovers = encounter_counts.dropna().select(
        "source", "target", col("count").alias("weight")
    )
    providers = encounter_counts.groupBy(
        "hospital", "providerid", col("target").alias("node")
    ).agg(F.sum(when(col("source").isNotNull(), col("count"))).alias("handovers_in"))
    outgoing_counts = handovers.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("handovers_out")
    )
    scores = page_rank(providers, handovers, iterations, damping)
    return (
        providers.join(outgoing_counts, "node", "left")
        .fillna(0)
        .join(scores, "node")
        .drop("node")
    )
