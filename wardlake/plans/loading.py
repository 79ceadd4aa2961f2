"""Helpers shared by all layers for resolving upstream tables and ingesting each source row exactly once.

A table records a *marker* for each applied load: its row count or a checksum. A load whose marker has changed, for
example due to late-arriving hospital data, is reprocessed. Only partitions that contain its keys are rewritten.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from wardlake.operators.history import History
from wardlake.operators.joins import KeySet
from wardlake.operators.loads import (
    in_loads,
    compute_load_checksums,
    count_rows_by_load,
    month_label,
)
from wardlake.storage.lake import Lake, Source, StagedWrite, Table
from wardlake.storage.scratch import materialize

DEFAULT_RUN_TIME = "2025-01-01 00:00:00"
# Name prefix of the history partitions that hold open versions, which a later load may still close.
OPEN_PART = "open"

LoadMarkers = dict[str, int]


def resolve_upstream_table(
    job: Callable,
    table: str,
    spark: SparkSession,
    source: Source,
    lake: Lake,
    **options,
) -> DataFrame:
    """Read the table written by an upstream job, running that job first if ``source`` is raw input."""
    if isinstance(source, Lake):
        return source.read(table)
    job(spark, source, lake, **options)
    return lake.read(table)


def get_applied_loads(table: Table) -> LoadMarkers:
    """Return the loads applied to a table, oldest first."""
    return table.notes.get("loads", {})


def get_withdrawn_loads(table: Table) -> list[str]:
    """Return the loads that were rolled back from a table and must not be reapplied."""
    return table.notes.get("withdrawn", [])


def find_changed_loads(table: Table, source_loads: LoadMarkers) -> LoadMarkers:
    """Return the source loads that are new or have a changed marker, oldest first, excluding withdrawn loads."""
    changed_loads = source_loads.items() - get_applied_loads(table).items()
    return {
        load: marker
        for load, marker in sorted(changed_loads)
        if load not in get_withdrawn_loads(table)
    }


def pending_loads(
    table: Table, deliveries: DataFrame, any_order: bool = False
) -> LoadMarkers:
    """Return the new or changed loads of an append-only source, using row counts as markers.

    Reprocessing a load that has grown requires all previously applied loads to be present in ``deliveries``, as
    does an out-of-order load unless ``any_order`` is set. Raises ``ValueError`` if any are missing.
    """
    applied = get_applied_loads(table)
    source_loads = count_rows_by_load(deliveries)
    pending = find_changed_loads(table, source_loads)
    needs_prior_loads = (
        pending.keys() & applied.keys() if any_order else is_backfill(table, pending)
    )
    if needs_prior_loads and (missing := sorted(applied.keys() - source_loads.keys())):
        raise ValueError(
            f"{table.name} cannot take the load of {min(pending)} without those of {missing}"
        )
    return pending


def pending_crawls(table: Table, crawls: DataFrame) -> LoadMarkers:
    """Return the new, changed or removed loads of a full bronze table, using checksums as markers.

    Use this for sources where a later API response may replace or delete rows.
    """
    return find_changed_loads(
        table,
        dict.fromkeys(get_applied_loads(table), 0) | compute_load_checksums(crawls),
    )


def is_backfill(table: Table, pending: LoadMarkers) -> bool:
    """Return whether any pending load is at or before the latest applied load."""
    return bool(pending) and min(pending) <= max(get_applied_loads(table), default="")


def merge_load_markers(table: Table, pending: LoadMarkers) -> LoadMarkers:
    """Return the table's load markers after applying the pending loads. A marker of 0 removes the load."""
    return {
        load: marker
        for load, marker in sorted((get_applied_loads(table) | pending).items())
        if marker
    }


def merge_into_history(
    table: Table,
    history: History,
    deliveries: DataFrame,
    find_pending: Callable = pending_loads,
) -> DataFrame:
    """Merge pending loads into a history table and return it. The result matches a full rebuild from all loads.

    Previously applied loads are skipped, so the merge is idempotent and safe to retry after an interruption.
    """
    pending = find_pending(table, deliveries)
    if table.exists and not pending:
        return table.read()
    return publish_merge(
        table, stage_merge(table, history, deliveries, pending), pending
    )


def stage_merge(
    table: Table, history: History, deliveries: DataFrame, pending: LoadMarkers
) -> StagedWrite:
    """Stage the history changes from the pending loads without publishing them."""
    incoming_df = deliveries.filter(in_loads(pending))
    if not table.exists:
        return _stage_versions(table, history, history.build(incoming_df))
    if is_backfill(table, pending):
        return _stage_rebuilt_keys(table, history, deliveries, pending)
    open_partitions = [
        partition for partition in table.parts if partition.startswith(OPEN_PART)
    ]
    partitions, affected_df, unchanged_df = split_partitions_by_keys(
        table, incoming_df, [history.key], open_partitions
    )
    return _stage_versions(
        table,
        history,
        history.merge(affected_df, incoming_df).unionByName(unchanged_df),
        partitions,
    )


def publish_merge(
    table: Table, staged_write: StagedWrite, pending: LoadMarkers, **notes
) -> DataFrame:
    """Atomically publish the staged rows together with the updated load markers."""
    return table.publish(
        staged_write, loads=merge_load_markers(table, pending), **notes
    )


def upsert_aggregates(
    table: Table,
    deliveries: DataFrame,
    pending: LoadMarkers,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert pending loads, in any order, into a table of per-key aggregates.

    ``deliveries`` has ``load_ts`` plus the table's columns, including ``first_load_ts``. ``aggregate`` must give
    the same result on raw and partially aggregated rows, and must pass rows with a null key through unchanged.
    """
    reapplied_loads = pending.keys() & get_applied_loads(table).keys()
    incoming_df = deliveries.filter(in_loads(pending))
    month = month_label("first_load_ts")
    all_loads_df = deliveries.filter(in_loads(merge_load_markers(table, pending)))
    if not table.parts or any(
        pending[load] < get_applied_loads(table)[load] for load in reapplied_loads
    ):
        result_df = aggregate(all_loads_df)
        partitions = list(table.parts)
    elif reapplied_loads:
        is_pending_null_key = col(keys[0]).isNull() & in_loads(pending, "first_load_ts")
        incoming_keys = KeySet(incoming_df, keys)
        partitions, unchanged_df = _find_partitions_to_rewrite(
            table, incoming_keys, is_pending_null_key
        )
        reprocess_df, _ = incoming_keys.split(all_loads_df)
        result_df = aggregate(
            reprocess_df.union(all_loads_df.filter(is_pending_null_key))
        ).unionByName(unchanged_df)
    else:
        partitions, affected_df, unchanged_df = split_partitions_by_keys(
            table, incoming_df, keys
        )
        result_df = aggregate(
            affected_df.unionByName(incoming_df.select(*affected_df.columns))
        ).unionByName(unchanged_df)
    return publish_merge(
        table, table.stage_changes(result_df, month, partitions), pending
    )


def split_partitions_by_keys(
    table: Table,
    incoming_df: DataFrame,
    keys: Sequence[str],
    candidate_partitions: Iterable[str] | None = None,
) -> tuple[list[str], DataFrame, DataFrame]:
    """Find the partitions that contain an incoming key and split their rows.

    Returns the partition names, the rows that may match an incoming key, and the rows that definitely do not.
    """
    incoming_keys = KeySet(incoming_df, keys)
    partitions = table.parts_of(
        incoming_keys.matching(table.located(candidate_partitions))
    )
    return partitions, *incoming_keys.sift(table.read(partitions))


def _stage_rebuilt_keys(
    table: Table, history: History, deliveries: DataFrame, pending: LoadMarkers
) -> StagedWrite:
    """Rebuild and stage the full history of keys that the pending loads contain or previously inserted or modified."""
    key = history.key
    is_stale = in_loads(pending, history.inserted) | in_loads(pending, history.modified)
    affected_keys_df = (
        deliveries.filter(in_loads(pending))
        .select(key)
        .union(table.read().filter(is_stale).select(key))
    )
    affected_keys = KeySet(affected_keys_df, [key])
    partitions, unchanged_df = _find_partitions_to_rewrite(
        table, affected_keys, is_stale
    )
    all_loads_df = deliveries.filter(in_loads(merge_load_markers(table, pending)))
    reprocess_df = affected_keys.split(all_loads_df)[0].union(
        all_loads_df.filter(col(key).isNull() & in_loads(pending))
    )
    return _stage_versions(
        table,
        history,
        history.build(materialize(reprocess_df)).unionByName(unchanged_df),
        partitions,
    )


def _find_partitions_to_rewrite(
    table: Table, affected_keys: KeySet, is_stale: Column
) -> tuple[list[str], DataFrame]:
    """Return the partitions with rows matching ``affected_keys`` or ``is_stale``, and their remaining rows."""
    located_df = table.located()
    partitions = table.parts_of(
        affected_keys.matching(located_df).union(located_df.filter(is_stale))
    )
    _, unchanged_df = affected_keys.split(table.read(partitions).filter(~is_stale))
    return partitions, unchanged_df


def _stage_versions(
    table: Table,
    history: History,
    versions_df: DataFrame,
    replaced_partitions: Iterable[str] = (),
) -> StagedWrite:
    """Stage open versions partitioned by load month, and the rest in a separate partition that newer loads skip."""
    partition = when(
        history.is_open(), concat_ws("-", lit(OPEN_PART), month_label(history.inserted))
    )
    return table.stage_changes(
        versions_df, partition.otherwise("settled"), replaced_partitions
    )
