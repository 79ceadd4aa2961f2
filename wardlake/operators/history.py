"""Slowly changing dimension (SCD) Type 2 versioning.

``deliveries`` are incoming rows with a key, a ``load_ts`` and any number of value columns. A ``trace`` function
applies a merge rule to the loads in chronological order and adds two columns: ``is_version``, whether the
row is inserted, and ``closed_at``, the timestamp of the load that closes it (null while it is current). All
loads are processed in one pass, so a backfill needs no more shuffles than a single merge.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    element_at,
    expr,
    flatten,
    get,
    lag,
    lead,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardlake.functions.parsing import moment
from wardlake.operators.joins import (
    lookup,
    find_duplicate_key_hashes,
    build_key_prefilter,
)
from wardlake.operators.shaping import rebalance_for_write, union_all
from wardlake.storage.scratch import materialize

# Keys with more rows than this are never collected into a single task. Both code paths give the same result.
HOT_KEY_ROW_THRESHOLD = 64

_MAX_TIMESTAMP = "9999-12-31 23:59:59.999999"


def trace_changes(
    deliveries: DataFrame,
    key: str,
    crowded_rows: int = HOT_KEY_ROW_THRESHOLD,
    raw_key: str | None = None,
) -> DataFrame:
    """Add ``is_version`` and ``closed_at`` to every incoming row using the silver layer's merge rule.

    A load closes a current row if any incoming row with the same key differs in a column where neither value is
    null. It then inserts every incoming row, including duplicates, whose key has no remaining current row. Null
    keys never match, so those rows are always inserted and never closed.

    ``raw_key`` names a source column that is null exactly when the key is, which allows predicate pushdown.
    """
    value_columns = [
        name for name in deliveries.columns if name not in (key, "load_ts")
    ]
    keyed_rows = deliveries.filter(col(raw_key or key).isNotNull()).withColumn(
        "_hash", xxhash64(key)
    )
    null_key_rows = rebalance_for_write(deliveries.filter(col(raw_key or key).isNull()))
    # A literal null key lets Spark prune this branch when a downstream query filters for non-null keys.
    null_key = lit(None).cast(deliveries.schema[key].dataType)
    result_dfs = [
        null_key_rows.withColumns(
            {key: null_key, "is_version": lit(True), "closed_at": moment(None)}
        )
    ]

    # Hash collisions are harmless: they only route a small key through a slower path.
    duplicate_hashes = find_duplicate_key_hashes(
        keyed_rows, [key], min(1, crowded_rows)
    )
    is_hot_key = col("count") > crowded_rows
    duplicate_key_count, duplicate_row_count, hot_key_count = duplicate_hashes.agg(
        count("*"), coalesce(F.sum("count"), lit(0)), count_if(is_hot_key)
    ).first()
    # Rows with a unique key need no comparison. When they are the majority, a second scan is cheaper than a shuffle.
    if keyed_rows.count() > 2 * duplicate_row_count:
        keyed_rows, unique_key_rows = build_key_prefilter(
            duplicate_hashes.select("_hash"), [key], duplicate_key_count
        )(keyed_rows)
        status_columns = {
            "is_version": col("load_ts").isNotNull(),
            "closed_at": moment(None),
        }
        result_dfs.append(unique_key_rows.drop("_hash").withColumns(status_columns))
    if hot_key_count:
        hot_key_hashes = materialize(duplicate_hashes.filter(is_hot_key))
        hot_key_rows = materialize(
            lookup(keyed_rows, hot_key_hashes, ["_hash"], "left_semi")
        )
        result_dfs.append(
            _build_versions_for_hot_keys(hot_key_rows, key, value_columns)
        )
        keyed_rows = lookup(keyed_rows, hot_key_hashes, ["_hash"], "left_anti")
    result_dfs.append(_build_versions_for_small_keys(keyed_rows, key, value_columns))
    return union_all(result_dfs)


def trace_states(deliveries: DataFrame, key: str) -> DataFrame:
    """Build versions using a stricter merge rule that also detects changes to or from null.

    A key's state in a load is its set of distinct rows. A state that differs from the previous one closes it
    and is inserted in full. Only the inserted rows are returned, deduplicated. States are compared without
    collecting their rows: two are equal if they have the same row count and every row of the later state
    was last seen in the earlier one.
    """
    columns = [name for name in deliveries.columns if name != "load_ts"]
    occurrences = (
        deliveries.groupBy(*columns)
        .agg(sort_array(collect_set("load_ts")).alias("_loads"))
        .select("*", posexplode("_loads").alias("_index", "load_ts"))
    )
    last_seen = get("_loads", col("_index") - 1)
    states = occurrences.groupBy(key, "load_ts").agg(
        count("*").alias("size"),
        when(F.min("_index") > 0, F.min(last_seen)).alias("all_seen_at"),
    )
    window = Window.partitionBy(key).orderBy("load_ts")
    same_size = col("size") == lag("size").over(window)
    same_rows = col("all_seen_at") == lag("load_ts").over(window)
    new_states = (
        states.withColumn("is_version", ~coalesce(same_size & same_rows, lit(False)))
        .filter("is_version")
        .select(
            key,
            "load_ts",
            "is_version",
            lead("load_ts").over(window).alias("closed_at"),
        )
    )
    return lookup(
        occurrences.select(*deliveries.columns), new_states, [key, "load_ts"], "inner"
    )


@dataclass(frozen=True)
class History:
    """SCD Type 2 configuration for a table: its key, audit column names, timestamp type and merge rule."""

    key: str
    inserted: str = "audit_insertdate"
    modified: str = "audit_modifieddate"
    current: str = "is_current"
    stamp_type: str = "timestamp_ntz"
    trace: Callable[[DataFrame, str], DataFrame] = trace_changes

    def build(self, deliveries: DataFrame) -> DataFrame:
        """Build the version history from the incoming rows, starting from an empty table."""
        audit_columns = {
            self.inserted: col("load_ts").cast(self.stamp_type),
            self.modified: coalesce("closed_at", "load_ts").cast(self.stamp_type),
            self.current: col("closed_at").isNull(),
        }
        versions = self.trace(deliveries, self.key).filter("is_version")
        return versions.withColumns(audit_columns).drop(
            "load_ts", "is_version", "closed_at"
        )

    def merge(self, current: DataFrame, deliveries: DataFrame) -> DataFrame:
        """Return the ``current`` versions, unchanged or closed, plus the versions inserted by newer loads.

        A key's current versions all come from one load, so they can be replayed as its initial load.
        """
        initial_load = current.withColumn(
            "load_ts", col(self.inserted).cast("timestamp_ntz")
        )
        return self.build(
            initial_load.select(*deliveries.columns).unionByName(deliveries)
        )

    def is_open(self) -> Column:
        """Return a predicate for versions that a later load can still close: current, with a non-null key."""
        return col(self.current) & col(self.key).isNotNull()

    def as_of(self, versions: DataFrame, timestamp: Column) -> DataFrame:
        """Return the versions that were current at ``timestamp``."""
        still_open = col(self.current) | (col(self.modified) > timestamp)
        return versions.filter((col(self.inserted) <= timestamp) & still_open)


def _build_versions_for_small_keys(
    deliveries: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Handle the common case in one shuffle by collecting each key's rows into an array and comparing them there."""
    # Map-side aggregation would not reduce the data, so repartition before aggregating.
    rows = deliveries.select(
        key, struct("load_ts", *value_columns).alias("_row")
    ).repartition(key)
    # Keep this non-nullable, or a later filter on is_version makes Spark repeat the row comparisons for a null check.
    inserting_loads = coalesce(_find_inserting_loads(col("_spans")), array())
    return (
        rows.groupBy(key)
        .agg(collect_list("_row").alias("_rows"))
        .withColumn(
            "_spans",
            expr(f"transform(_rows, own -> {_span('own', '_rows', value_columns)})"),
        )
        .withColumn("_inserting", inserting_loads)
        .select(
            key,
            "_spans",
            "_inserting",
            posexplode_outer("_rows").alias("_index", "_row"),
        )
        .select(key, "_row.*", *_version_status_columns(get("_spans", "_index")))
    )


def _build_versions_for_hot_keys(
    deliveries: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Handle keys with any number of rows while keeping those rows distributed across partitions.

    A value differs from some value in a load if and only if it differs from the load's minimum or maximum. Two
    rows of per-column minima and maxima can therefore represent all of a key's rows in a load.
    """
    min_max_structs = [
        struct("load_ts", *[agg_func(name).alias(name) for name in value_columns])
        for agg_func in (F.min, F.max)
    ]
    load_bounds = materialize(
        deliveries.groupBy(key, "load_ts")
        .agg(array(*min_max_structs).alias("_rows"))
        .groupBy(key)
        .agg(flatten(collect_list("_rows")).alias("_rows"))
    )
    rows = deliveries.select(key, struct("load_ts", *value_columns).alias("_row"))
    span = expr(_span("_row", "_rows", value_columns))
    inserting_loads = _find_inserting_loads(collect_set(span)).alias("_inserting")
    key_summaries = materialize(
        lookup(rows, load_bounds, [key])
        .groupBy(key)
        .agg(inserting_loads)
        .join(load_bounds, key)
    )
    return (
        lookup(rows, key_summaries, [key])
        .withColumn("_span", span)
        .select(key, "_row.*", *_version_status_columns(col("_span")))
    )


def _span(row: str, other_rows: str, value_columns: Sequence[str]) -> str:
    """Build SQL for a row's validity span, from its own load to the first later load with a different value."""
    change_condition = " OR ".join(
        f"{row}.`{name}` != other.`{name}`" for name in value_columns
    )
    close_condition = f"other.load_ts > {row}.load_ts AND ({change_condition})"
    valid_to = f"array_min(transform({other_rows}, other -> if({close_condition}, other.load_ts, TIMESTAMP_NTZ '{_MAX_TIMESTAMP}')))"
    return f"named_struct('since', {row}.load_ts, 'until', {valid_to})"


def _find_inserting_loads(spans: Column) -> Column:
    """Return the loads that insert rows for a key: the first load, then each load that closes the last open row.

    Folds over the sorted spans, accumulating those of inserted rows. The last accumulated span is therefore the
    longest so far in its load, and the next must start either in the same load or in the load that closes it.
    """

    def append_if_inserted(acc: Column, span: Column) -> Column:
        last_span = element_at(acc, -1)
        is_inserted = span["since"].isin(last_span["since"], last_span["until"])
        return when(is_inserted, array_append(acc, span)).otherwise(acc)

    return aggregate(sort_array(spans), array(array_min(spans)), append_if_inserted)[
        "since"
    ]


def _version_status_columns(span: Column) -> list[Column]:
    """Derive ``is_version`` and ``closed_at`` from a row's validity span and its key's inserting loads."""
    is_version = array_contains("_inserting", span["since"])
    closed_at = when(
        is_version & (span["until"] < moment(_MAX_TIMESTAMP)), span["until"]
    )
    return [is_version.alias("is_version"), closed_at.alias("closed_at")]
