"""Daily encounter volume forecasting by department."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    weekday,
    zeroifnull,
)

from wardlake.functions.parsing import day
from wardlake.operators.joins import lookup
from wardlake.sources.extracts import read_encounters
from wardlake.storage.lake import Source
from wardlake.storage.scratch import materialize

# Exponential decay factor for a department's level: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.85


def encounter_volume_forecast(
    spark: SparkSession, source: Source, *, start: str = "2024-09-02", days: int = 28
) -> DataFrame:
    """Return forecast and actual daily encounters per department for ``days`` days from ``start``.

    Only dates before ``start`` are used for fitting. The forecast is the department's exponentially smoothed
    weekly volume, distributed across days by its hospital's day-of-week seasonality. Seasonality is estimated
    per hospital because a single department has too little data.
    """
    department_key = ["hospital", "departmentid"]
    encounters = read_encounters(
        spark, source, "departmentid", "encounterdate"
    ).dropna()
    daily_counts = materialize(
        encounters.groupBy(*department_key, "encounterdate").count()
    )
    history = daily_counts.filter(col("encounterdate") < day(start))

    weeks_ago = floor((datediff(day(start), "encounterdate") - 1) / 7)
    # Weeks without encounters have no rows, so sum the weights of all weeks since the department's first encounter.
    total_weight = (1 - F.pow(lit(WEEKLY_DECAY), F.max(weeks_ago) + 1)) / (
        1 - WEEKLY_DECAY
    )
    weighted_sum = F.sum(col("count") * F.pow(lit(WEEKLY_DECAY), weeks_ago))
    levels = history.groupBy(*department_key).agg(
        (weighted_sum / total_weight).alias("per_week")
    )

    weekday_counts = history.groupBy(
        "hospital", weekday("encounterdate").alias("weekday")
    ).agg(F.sum("count").alias("count"))
    weekday_share = col("count") / F.sum("count").over(Window.partitionBy("hospital"))
    seasonality = weekday_counts.select(
        "hospital", "weekday", weekday_share.alias("weekday_share")
    )

    horizon = levels.withColumn(
        "forecast_date", explode(sequence(day(start), day(start) + (days - 1)))
    )
    forecast = lookup(
        horizon.withColumn("weekday", weekday("forecast_date")),
        seasonality,
        ["hospital", "weekday"],
    )
    actuals = daily_counts.withColumnRenamed("encounterdate", "forecast_date")
    return forecast.join(actuals, [*department_key, "forecast_date"], "left").select(
        *department_key,
        "forecast_date",
        zeroifnull("count").alias("actual_encounters"),
        (col("per_week") * zeroifnull("weekday_share")).alias("forecast_encounters"),
    )
