"""Recover a history table from an interrupted merge or a bad load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from wardlake.operators.history import History
from wardlake.operators.loads import in_loads, format_load_name
from wardlake.operators.shaping import union_all
from wardlake.plans import conform
from wardlake.plans.loading import (
    get_applied_loads,
    merge_into_history,
    pending_loads,
    publish_merge,
    stage_merge,
    get_withdrawn_loads,
)
from wardlake.sources.extracts import read_entity
from wardlake.storage.lake import Lake, Source, Table


def roll_back_load(
    table: Table, history: History, source_df: DataFrame, load: str
) -> DataFrame:
    """Roll back ``load`` and return the history table as if that load had never been applied.

    ``source_df`` must contain all applied loads. Only the load's keys are rebuilt, and only their partitions are
    rewritten. The load is recorded as withdrawn in the same commit, so later merges skip it.
    """
    if load in get_withdrawn_loads(table):
        return table.read()
    if load not in get_applied_loads(table):
        raise ValueError(
            f"{table.name} holds no load of {load}, only {list(get_applied_loads(table))}"
        )

    tombstone = {load: 0}
    staged_write = stage_merge(table, history, source_df, tombstone)
    return publish_merge(
        table, staged_write, tombstone, withdrawn=[*get_withdrawn_loads(table), load]
    )


def encounters_load_rollback(
    spark: SparkSession,
    source: Source,
    lake: Lake | None = None,
    *,
    load: str | None = None,
) -> DataFrame:
    """Roll back a bad load from the encounter history and rebuild the later versions that depend on it.

    Pending loads are merged first. ``load`` defaults to the second-oldest load.
    """
    table = (lake or Lake.scratch(spark)).table("silver.encounters")
    source_df = conform.conform_encounters(read_entity(spark, source, "encounters"))
    merge_into_history(table, conform.ENCOUNTER_HISTORY, source_df)
    known_loads = sorted([*get_applied_loads(table), *get_withdrawn_loads(table)])
    if load is None and len(known_loads) < 2:
        return table.read()
    return roll_back_load(
        table,
        conform.ENCOUNTER_HISTORY,
        source_df,
        format_load_name(load or known_loads[1]),
    )


def transactions_merge_restart(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Run a recovery drill: build the transaction history load by load, simulating a failure in the latest one.

    The job then restarts from the stored state and replays the latest load once more. Returns the received,
    inserted and closed row counts per load, which must match those of an uninterrupted run.
    """
    lake = lake or Lake.scratch(spark)
    table_name = "silver.transactions"
    history = conform.TRANSACTION_HISTORY
    source_df = conform.conform_transactions(read_entity(spark, source, "transactions"))

    table = lake.table(table_name)
    pending = pending_loads(table, source_df)
    latest_loads = list(pending)[-1:]
    for load, row_count in pending.items():
        staged_write = stage_merge(table, history, source_df, {load: row_count})
        if load not in latest_loads:
            publish_merge(table, staged_write, {load: row_count})

    merge_into_history(lake.table(table_name), history, source_df)
    versions_df = merge_into_history(
        lake.table(table_name), history, source_df.filter(in_loads(latest_loads))
    )
    return summarize_load_changes(versions_df, history, source_df)


def summarize_load_changes(
    versions_df: DataFrame, history: History, source_df: DataFrame
) -> DataFrame:
    """Count the rows received, inserted and closed by each load, with a running total of current rows."""
    event_dfs = {
        "rows_received": source_df.select("load_ts"),
        "rows_inserted": versions_df.select(history.inserted),
        "rows_closed": versions_df.filter(~col(history.current)).select(
            history.modified
        ),
    }
    all_events_df = union_all(
        df.toDF("load_ts").withColumn("event", lit(name))
        for name, df in event_dfs.items()
    )
    counts_df = all_events_df.groupBy("load_ts").agg(
        *[count_if(col("event") == name).alias(name) for name in event_dfs]
    )
    net_change = col("rows_inserted") - col("rows_closed")
    # An unpartitioned window is safe here because there is only one row per load.
    return counts_df.withColumn(
        "current_rows", F.sum(net_change).over(Window.orderBy("load_ts"))
    )
