"""Refresh the fact table incrementally and publish a change feed so consumers can avoid a full reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardlake.functions.parsing import moment
from wardlake.operators.joins import KeySet
from wardlake.operators.loads import month_label
from wardlake.operators.shaping import (
    fingerprint,
    net_changes,
    rebalance_for_write,
    replicate_rows,
    union_all,
)
from wardlake.plans import star
from wardlake.plans.conform import TRANSACTION_HISTORY
from wardlake.plans.loading import (
    DEFAULT_RUN_TIME,
    get_applied_loads,
    split_partitions_by_keys,
)
from wardlake.plans.silver import silver_transactions
from wardlake.storage.lake import Lake, Source


def gold_fact_incremental_refresh(
    spark: SparkSession,
    source: Source,
    lake: Lake | None = None,
    *,
    run_time: str = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Incrementally refresh the fact table and return only the changed rows.

    Each change has a signed ``copies`` count: positive for inserts, negative for deletes. Changes are retained in
    ``gold.fact_transactions_changes`` until the next refresh. A missing fact table is first initialized to its
    state before the latest load. The table is partitioned by service month, and only partitions with a changed
    transaction are rewritten. The result is published only if its checksum matches that of a full refresh.
    """
    lake = lake or Lake.scratch(spark)
    versions_df = silver_transactions(spark, source, lake)
    silver_loads = get_applied_loads(lake.table("silver.transactions"))
    month = month_label("servicedate")

    fact_table = lake.table("gold.fact_transactions")
    change_feed = lake.table("gold.fact_transactions_changes")
    if not fact_table.exists:
        prior_loads = dict(list(silver_loads.items())[:-1])
        baseline_df = star.build_fact_rows(
            TRANSACTION_HISTORY.as_of(
                versions_df, moment(max(prior_loads, default=None))
            )
        )
        fact_table.publish(
            fact_table.stage_changes(
                rebalance_for_write(
                    star.with_refreshed_at(baseline_df, run_time), month
                ),
                month,
            ),
            loads=prior_loads,
        )
    elif (
        change_feed.exists
        and get_applied_loads(change_feed)
        == get_applied_loads(fact_table)
        == silver_loads
    ):
        return change_feed.read()

    published_loads = list(get_applied_loads(fact_table).items())
    if published_loads == list(silver_loads.items())[: len(published_loads)]:
        changes_df = compute_fact_changes(
            versions_df, max(get_applied_loads(fact_table), default=None)
        )
    else:
        # Late data or a rollback rewrote history, so audit timestamps no longer identify changes. Use a full diff.
        changes_df = net_changes(
            fact_table.read().drop("refreshed_at"), star.fact_transactions(versions_df)
        )
    staged_changes = change_feed.stage(changes_df, "all")
    changes_df = change_feed.preview(staged_changes)

    partitions, affected_df, unchanged_df = split_partitions_by_keys(
        fact_table, changes_df, ["transactionid"]
    )
    updated_df = apply_changes(affected_df, changes_df, run_time).unionByName(
        unchanged_df
    )
    staged_fact = fact_table.stage_changes(
        rebalance_for_write(updated_df, month), month, partitions
    )
    if fingerprint(fact_table.preview(staged_fact).drop("refreshed_at")) != fingerprint(
        star.fact_transactions(versions_df)
    ):
        raise RuntimeError(
            f"{fact_table.name} does not follow from silver any more; refresh it in full"
        )
    changes_df = change_feed.publish(staged_changes, loads=silver_loads)
    fact_table.publish(staged_fact, loads=silver_loads)
    return changes_df


def compute_fact_changes(versions_df: DataFrame, since: str | None) -> DataFrame:
    """Compute the net fact table changes from the versions closed or inserted after the load ``since``."""
    is_changed = (
        lit(True) if since is None else col("audit_modifieddate") > moment(since)
    )
    changed_df = versions_df.filter(is_changed)
    superseded_df = changed_df.filter(col("audit_insertdate") <= moment(since))
    return net_changes(
        star.build_fact_rows(superseded_df), star.fact_transactions(changed_df)
    )


def apply_changes(
    fact_df: DataFrame, changes_df: DataFrame, run_time: str
) -> DataFrame:
    """Apply the changes to the fact rows. Unaffected transactions keep their ``refreshed_at``."""
    matched_df, unchanged_df = KeySet(changes_df, ["transactionid"]).split(fact_df)
    columns = changes_df.drop("copies").columns
    existing_df = matched_df.select(*columns, lit(1).alias("copies"))
    net_counts_df = (
        union_all([existing_df, changes_df])
        .groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
    )
    return unchanged_df.unionByName(
        star.with_refreshed_at(replicate_rows(net_counts_df, "copies"), run_time)
    )
