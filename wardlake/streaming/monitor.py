"""Monitoring of the transaction feed for late-arriving and invalid rows.

Spark's built-in watermark advances per micro-batch and silently drops late rows. The watermark used here
advances per load, so the metrics do not depend on batching, and late rows are retained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, date_sub, lit, weekday, when

from wardlake.functions.logic import map_lookup
from wardlake.functions.parsing import parse_date
from wardlake.operators.shaping import rebalance_for_write
from wardlake.plans.conform import is_quarantined
from wardlake.sources.extracts import parse_typed_columns
from wardlake.sources.inputs import stream_input
from wardlake.sources.schemas import TRANSACTIONS
from wardlake.storage.lake import Lake
from wardlake.streaming.runner import Batch, run_available_now

COUNTS_TABLE = "audit.weekly_feed_counts"
LATE_TABLE = "quarantine.late_transactions"
ALLOWED_DELAY_DAYS = 30


def stream_weekly_feed_monitor(
    spark: SparkSession, input_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count on-time, late and quarantined transaction rows by hospital and week of modification.

    A row is late if its modified date is more than 30 days before the latest one in any earlier load. Late rows
    are written to ``quarantine.late_transactions``. Rows whose modified date is missing, unparseable or after
    the load date have a null week and count as on time.
    """
    lake = lake or Lake.scratch(spark)
    run_available_now(
        stream_input(spark, input_dir, "emr_transactions"),
        lake,
        "weekly_feed_monitor",
        _count_batch,
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("on_time_rows", "late_rows", "quarantined_rows")
    ]
    return lake.read(COUNTS_TABLE).groupBy("hospital", "week_start").agg(*sum_exprs)


def _count_batch(batch: Batch) -> None:
    modified_date = parse_date("modifieddate")
    events_df = batch.keep().withColumn(
        "event_date", when(modified_date <= col("load_ts").cast("date"), modified_date)
    )
    max_dates_df = (
        events_df.groupBy("load_ts").agg(F.max("event_date").alias("newest")).dropna()
    )
    batch_max_dates = dict(
        max_dates_df.selectExpr("string(load_ts)", "string(newest)").collect()
    )
    stored_max_dates = batch.lake.table(COUNTS_TABLE).notes.get("newest_events", {})
    max_date_by_load = stored_max_dates | {
        load_ts: max(event_date, stored_max_dates.get(load_ts, event_date))
        for load_ts, event_date in batch_max_dates.items()
    }

    prior_max_date = map_lookup(
        col("load_ts"),
        {
            load_ts: _max_event_time_before(load_ts, max_date_by_load)
            for load_ts in batch_max_dates
        },
    )
    watermark = date_sub(prior_max_date.cast("date"), ALLOWED_DELAY_DAYS)
    is_late = coalesce(col("event_date") < watermark, lit(False))
    batch.append(
        LATE_TABLE,
        rebalance_for_write(events_df.filter(is_late)).withColumn(
            "watermark", watermark
        ),
    )

    week_start = date_sub("event_date", weekday("event_date")).alias("week_start")
    flagged_df = parse_typed_columns(events_df, TRANSACTIONS).select(
        "hospital", week_start, is_late.alias("is_late"), is_quarantined("transactions")
    )
    is_on_time = ~col("is_late")
    counts_df = flagged_df.groupBy("hospital", "week_start").agg(
        count_if(is_on_time).alias("on_time_rows"),
        count_if("is_late").alias("late_rows"),
        count_if(is_on_time & col("is_quarantined")).alias("quarantined_rows"),
    )
    batch.append(COUNTS_TABLE, counts_df, newest_events=max_date_by_load)


def _max_event_time_before(
    load_ts: str, max_date_by_load: dict[str, str]
) -> str | None:
    return max(
        (
            event_date
            for other_load_ts, event_date in max_date_by_load.items()
            if other_load_ts < load_ts
        ),
        default=None,
    )
