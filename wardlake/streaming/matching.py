"""Stream-stream join of two feeds whose matching rows may arrive any number of loads apart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest

from wardlake.functions.parsing import parse_date
from wardlake.operators.joins import lookup, within_days_join
from wardlake.sources.inputs import stream_input
from wardlake.storage.lake import Lake
from wardlake.streaming.runner import Batch, run_available_now

SEEN_TABLE = "silver.seen_visits_and_charges"
PAIRS_TABLE = "silver.encounter_charges"
MAX_DAYS_AFTER_VISIT = 30

_ENCOUNTER_KEY = ["encounterid", "hospital"]
# Uniquely identifies a visit or a charge. Both feeds are unioned into one stream, where visits have a null transactionid.
_DEDUP_KEY = [*_ENCOUNTER_KEY, "transactionid", "day"]


def stream_encounter_charge_join(
    spark: SparkSession, input_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Join each encounter to its charges dated up to 30 days later, regardless of arrival order.

    Each pair is appended once, with the timestamp of the load that completed the match. Returns all pairs so far.
    """
    lake = lake or Lake.scratch(spark)

    def read_feed(table_name: str, date_column: str, *id_columns: str) -> DataFrame:
        stream_df = stream_input(spark, input_dir, table_name)
        return stream_df.select(
            *_ENCOUNTER_KEY,
            *id_columns,
            parse_date(date_column).alias("day"),
            "load_ts"
        ).dropna()

    visits = read_feed("emr_encounters", "encounterdate")
    charges = read_feed("emr_transactions", "servicedate", "transactionid")
    run_available_now(
        charges.unionByName(visits, allowMissingColumns=True),
        lake,
        "encounter_charges",
        _append_pairs,
    )
    return lake.read(PAIRS_TABLE)


def _append_pairs(batch: Batch) -> None:
    incoming_df = batch.rows.groupBy(*_DEDUP_KEY).agg(F.min("load_ts").alias("load_ts"))
    # Offsets are at most 28 days apart, so they cover every monthly partition that could contain a match.
    day_offsets = (
        *range(-MAX_DAYS_AFTER_VISIT, MAX_DAYS_AFTER_VISIT, 28),
        MAX_DAYS_AFTER_VISIT,
    )
    existing_df = batch.earlier(
        SEEN_TABLE,
        _ENCOUNTER_KEY,
        like=incoming_df,
        days=[date_add("day", offset) for offset in day_offsets],
    )
    new_df = batch.append(
        SEEN_TABLE,
        lookup(incoming_df, existing_df, _DEDUP_KEY, "left_anti", match_nulls=True),
        col("day"),
    )
    batch.append(
        PAIRS_TABLE,
        _pairs(visits=new_df, charges=existing_df).union(
            _pairs(visits=new_df.union(existing_df), charges=new_df)
        ),
    )


def _pairs(visits: DataFrame, charges: DataFrame) -> DataFrame:
    is_visit = col("transactionid").isNull()
    encounters_df = visits.filter(is_visit).select(
        *_ENCOUNTER_KEY,
        col("day").alias("encounterdate"),
        col("load_ts").alias("visit_load_ts")
    )
    services_df = charges.filter(~is_visit).withColumnRenamed("day", "servicedate")
    pairs_df = within_days_join(
        services_df,
        encounters_df,
        _ENCOUNTER_KEY,
        "servicedate",
        "encounterdate",
        MAX_DAYS_AFTER_VISIT,
    )
    matched_load_ts = greatest("load_ts", "visit_load_ts").alias("matched_load_ts")
    return pairs_df.select(
        "hospital",
        "encounterid",
        "transactionid",
        "encounterdate",
        "servicedate",
        matched_load_ts,
    )
