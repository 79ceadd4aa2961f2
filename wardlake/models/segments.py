"""Cluster patients by visit count, charges, unpaid balance and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_distinct,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from wardlake.functions.money import exact_sum, total
from wardlake.functions.parsing import day
from wardlake.operators.shaping import literal_dataframe
from wardlake.sources.extracts import read_charges
from wardlake.storage.lake import Lake, Source
from wardlake.storage.scratch import materialize

MODEL_TABLE = "models.patient_segments"
MEASURES = ("visits", "charged", "balance", "days_since")

_MODEL_SCHEMA = (
    "segment int, centre array<double>, means array<double>, spreads array<double>"
)


def patient_segments(
    spark: SparkSession,
    source: Source,
    lake: Lake | None = None,
    *,
    segments: int = 5,
    report_date: str = "2024-12-31",
    seed: int = 1,
) -> DataFrame:
    """Cluster patients with k-means on the four log-transformed, standardised measures.

    Segments are numbered in ascending order of charges. The scaling parameters and centroids are stored so
    that ``assign_segments`` can assign new patients.
    """
    charges = read_charges(
        spark, source, "encounterid", "patientid", "servicedate", "amount", "paidamount"
    )
    patients = materialize(
        charges.dropna(subset=["patientid", "servicedate"])
        .groupBy("hospital", "patientid")
        .agg(
            count_distinct("encounterid").alias("visits"),
            total("amount").alias("charged"),
            (exact_sum("amount") - exact_sum("paidamount"))
            .cast("double")
            .alias("balance"),
            datediff(day(report_date), F.max("servicedate")).alias("days_since"),
        )
    )
    if patients.isEmpty():
        return patients.withColumn("segment", lit(0))
    model = (
        (lake or Lake.scratch(spark))
        .table(MODEL_TABLE)
        .replace(fit_segments(patients, segments, seed))
    )
    return assign_segments(patients, model)


def fit_segments(patients: DataFrame, segments: int, seed: int) -> DataFrame:
    """Fit k-means and return each ``segment`` with its ``centre`` and the scaling ``means`` and ``spreads``."""
    means, stddevs = patients.agg(
        array(*[avg(_log_transform(name)) for name in MEASURES]),
        array(*[stddev_pop(_log_transform(name)) for name in MEASURES]),
    ).first()
    stddevs = [stddev or 1.0 for stddev in stddevs]
    features = patients.select(
        array_to_vector(array(*_standardized_features(means, stddevs))).alias(
            "features"
        )
    )
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans_model = KMeans(
        k=segments, seed=seed, maxIter=50, tol=0.01, solver="row"
    ).fit(features)

    centroids = sorted(
        (centroid.tolist() for centroid in kmeans_model.clusterCenters()),
        key=lambda centroid: centroid[1],
    )
    scaling_params = {"means": means, "spreads": stddevs}
    rows = [
        {"segment": segment_id, "centre": centroid} | scaling_params
        for segment_id, centroid in enumerate(centroids)
    ]
    return literal_dataframe(patients.sparkSession, rows, _MODEL_SCHEMA)


def assign_segments(patients: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each patient the ``segment`` with the nearest centroid. ``model`` has one row per segment."""
    model_rows = model.collect()
    features = _standardized_features(model_rows[0].means, model_rows[0].spreads)

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(features, centroid)
        )

    distances = [
        struct(squared_distance(row.centre), lit(row.segment).alias("segment"))
        for row in model_rows
    ]
    return patients.withColumn("segment", array_min(array(*distances))["segment"])


def _log_transform(name: str) -> Column:
    return log1p(greatest(col(name), lit(0)))


def _standardized_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (_log_transform(name) - mean) / stddev
        for name, mean, stddev in zip(MEASURES, means, stddevs)
    ]
