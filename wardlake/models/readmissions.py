"""Score inpatient admissions for 30-day readmission risk."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    log1p,
    unix_date,
    zeroifnull,
)

from wardlake.analytics.care import (
    FOLLOW_UP_DAYS,
    PATIENT_KEY,
    PATIENT_DAY_KEY,
    read_dated_encounters,
    is_admission,
    with_readmissions,
)
from wardlake.functions.parsing import day
from wardlake.functions.people import age_on, gender_code, known_birth_date
from wardlake.models.classifier import Classifier
from wardlake.operators.joins import lookup
from wardlake.sources.extracts import read_latest_records
from wardlake.storage.lake import Lake, Source
from wardlake.storage.scratch import materialize

READMISSION_MODEL = Classifier(
    "readmission_risk",
    categorical=("departmentid", "gender"),
    numeric=("age_in_decades", "admissions_last_month", "encounters_last_half_year"),
    penalty=10.0,
)
# Ages are centred on this value so that a missing age is treated as a typical one.
_DEFAULT_AGE = 60


def readmission_risk_model(
    spark: SparkSession,
    source: Source,
    lake: Lake | None = None,
    *,
    cutoff: str = "2024-07-01"
) -> DataFrame:
    """Train on admissions whose 30-day follow-up ended before ``cutoff`` and score admissions on or after it.

    Writes the model, its scores, and evaluation metrics for the scored admissions with complete follow-up.
    """
    lake = lake or Lake.scratch(spark)
    admissions = materialize(build_admission_features(spark, source))
    admission_date = col("encounterdate")
    training_df = admissions.filter(
        admission_date
        < day(date.fromisoformat(cutoff) - timedelta(days=FOLLOW_UP_DAYS))
    )

    READMISSION_MODEL.train(lake, training_df.withColumn("label", col("readmitted")))
    scored = READMISSION_MODEL.score(
        lake, admissions.filter(admission_date >= day(cutoff)), "risk"
    )
    columns = ["hospital", "encounterid", "encounterdate", "readmitted", "risk"]
    scores = lake.table("models.readmission_risk_scores").replace(
        scored.select(*columns)
    )
    evaluation_end_date = scores.agg(F.max(admission_date) - FOLLOW_UP_DAYS).scalar()
    READMISSION_MODEL.record_quality(
        lake,
        scores.filter(admission_date <= evaluation_end_date),
        col("readmitted"),
        "risk",
    )
    return scores


def build_admission_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build the label and features for each admission. Utilisation features use prior days only, to avoid leakage."""
    columns = [
        "encounterid",
        *PATIENT_DAY_KEY,
        "departmentid",
        is_admission().alias("is_admission"),
    ]
    encounters = materialize(
        read_dated_encounters(spark, source, "encountertype", "departmentid").select(
            *columns
        )
    )
    daily_counts = encounters.groupBy(*PATIENT_DAY_KEY).agg(
        count("*").alias("encounters"), count_if("is_admission").alias("admissions")
    )

    def rolling_log_count(count_column: str, lookback_days: int) -> Column:
        window = (
            Window.partitionBy(*PATIENT_KEY)
            .orderBy(unix_date("encounterdate"))
            .rangeBetween(-lookback_days, -1)
        )
        return F.round(log1p(zeroifnull(F.sum(count_column).over(window))), 1)

    utilization = daily_counts.withColumns(
        {
            "admissions_last_month": rolling_log_count("admissions", 30),
            "encounters_last_half_year": rolling_log_count("encounters", 182),
        }
    )
    records = read_latest_records(spark, source, "patients", "gender", "dob")
    patients = records.withColumn("dob", known_birth_date("dob"))
    admission_days = with_readmissions(utilization.filter(col("admissions") > 0)).join(
        patients, list(PATIENT_KEY), "left"
    )
    features = lookup(
        encounters.filter("is_admission"), admission_days, PATIENT_DAY_KEY
    )
    scaled_age = floor((age_on("dob", "encounterdate") - _DEFAULT_AGE) / 5) / 2
    return features.withColumns(
        {"age_in_decades": scaled_age, "gender": gender_code("gender")}
    )
