"""Upserts and history tracking for code lists, where each key has one value that may change over time."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from wardlake.functions.logic import map_lookup
from wardlake.operators.joins import lookup
from wardlake.operators.ranking import top_n_per_group


def upsert_retiring(
    stored: DataFrame | None,
    incoming: DataFrame,
    *,
    key: str,
    value: str,
    updated: str,
    current: str
) -> DataFrame:
    """Upsert loads, identified by their ``updated`` timestamp, into a table that keeps no value history.

    Rows whose key did not exist before their load are inserted unchanged. If a stored key arrives with a
    different value, its row takes that value (the smallest, if several differ) and that load's timestamp, and is
    permanently marked as not current. Keys absent from ``incoming`` are left unchanged.
    """
    # At least one of a load's two smallest distinct values differs from the stored value, so two are enough.
    distinct_values_df = incoming.select(key, updated, value).distinct()
    candidates_df = top_n_per_group(
        distinct_values_df, [key, updated], [asc_nulls_last(value)], 2, "_rank"
    )
    updates_df = candidates_df.groupBy(key).agg(
        sort_array(collect_list(struct(updated, value))).alias("_offers")
    )

    base_df = incoming
    if stored is not None:
        base_df = stored.unionByName(
            lookup(incoming, stored.select(key).distinct(), [key], "left_anti")
        )
    joined_df = lookup(base_df, updates_df, [key])
    target_df = joined_df.filter(
        col("_offers").isNull() | (col(updated) <= col("_offers")[0][updated])
    )

    def apply_update(state: Column, update: Column) -> Column:
        should_update = (update[updated] > state[updated]) & (
            update[value] != state[value]
        )
        return when(should_update, update).otherwise(state)

    initial_state = struct(updated, value)
    final_state = col("_final")
    column_updates = {
        current: col(current) & (final_state[updated] == col(updated)),
        value: final_state[value],
        updated: final_state[updated],
    }
    merged_df = target_df.withColumn(
        "_final",
        coalesce(aggregate("_offers", initial_state, apply_update), initial_state),
    )
    return merged_df.withColumns(column_updates).select(*incoming.columns)


def build_validity_periods(
    snapshots_df: DataFrame, snapshot_dates: Sequence[str], *, key: str, value: str
) -> DataFrame:
    """Build SCD Type 2 validity periods from consecutive full snapshots.

    ``snapshots_df`` has one row per key and ``listed_on`` date, with ``valid_from`` as the earliest date that row is
    known to be valid. ``snapshot_dates`` lists all snapshot dates in order. A period ends on the date of the next
    snapshot, with ``end_reason`` 'changed' or 'removed', and is current if there is no later snapshot.
    """
    key_window = Window.partitionBy(key).orderBy("listed_on")
    next_snapshot_date = map_lookup(
        col("listed_on"), dict(pairwise(snapshot_dates))
    ).cast("date")
    in_next_snapshot = lead("listed_on").over(key_window) == col("valid_to")
    period_continues = coalesce(
        in_next_snapshot & lead(value).over(key_window).eqNullSafe(col(value)),
        lit(False),
    )
    is_period_start = ~lag("_goes_on", 1, False).over(key_window)
    is_current = col("valid_to").isNull()
    end_reason = when(col("_still_listed"), "changed").when(~is_current, "removed")
    return (
        snapshots_df.withColumn("valid_to", next_snapshot_date)
        .withColumns({"_still_listed": in_next_snapshot, "_goes_on": period_continues})
        .withColumn("_began", when(is_period_start, col("valid_from")))
        .withColumn("valid_from", F.max("_began").over(key_window))
        .filter(~col("_goes_on"))
        .withColumns({"is_current": is_current, "end_reason": end_reason})
        .select(key, "valid_from", "valid_to", value, "is_current", "end_reason")
    )
