"""Alternative merge strategies for silver tables, for cases where the standard merges lose information."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from wardlake.functions.parsing import day, parse_date
from wardlake.operators.history import trace_states
from wardlake.operators.joins import split_by_duplicate_keys
from wardlake.operators.loads import in_loads, load_label
from wardlake.operators.shaping import rebalance_for_write
from wardlake.operators.upserts import build_validity_periods
from wardlake.plans import conform
from wardlake.plans.loading import (
    OPEN_PART,
    get_applied_loads,
    upsert_aggregates,
    merge_load_markers,
    merge_into_history,
    pending_crawls,
    pending_loads,
    publish_merge,
    is_backfill,
)
from wardlake.plans.silver import ingest_icd_crawls
from wardlake.sources.extracts import read_entity, parse_typed_columns
from wardlake.sources.schemas import TRANSACTIONS
from wardlake.storage.lake import Lake, Source

NULL_SAFE_PATIENT_HISTORY = replace(conform.PATIENT_HISTORY, trace=trace_states)


def patients_history_null_safe(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Maintain a patient history with null-safe change detection, which captures changes to and from null.

    A key's current rows always match its latest load, and redelivering the same rows is a no-op. Rows
    without an id cannot be versioned and are written to ``quarantine.patients_without_id``.
    """
    lake = lake or Lake.scratch(spark)
    raw_df = read_entity(spark, source, "patients")
    has_id = col("patientid").isNotNull()
    lake.table("quarantine.patients_without_id").put(
        rebalance_for_write(raw_df.filter(~has_id)), load_label()
    )
    conformed_df = conform.conform_patients(raw_df.filter(has_id))
    return merge_into_history(
        lake.table("silver.patients_null_safe"), NULL_SAFE_PATIENT_HISTORY, conformed_df
    )


def icd_codes_versioned(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of diagnosis codes, versioning description changes and closing removed codes.

    If a code has conflicting descriptions within one crawl, the lexicographically smallest is used.
    """
    lake = lake or Lake.scratch(spark)
    table = lake.table("silver.icd_code_versions")
    crawls_df = ingest_icd_crawls(spark, source, lake)
    pending = pending_crawls(table, crawls_df)
    if table.exists and not pending:
        return table.read()

    # A backfill requires replaying all crawls.
    is_incremental = bool(get_applied_loads(table)) and not is_backfill(table, pending)
    loads_to_apply = pending if is_incremental else merge_load_markers(table, pending)
    crawl_dates = [load.split()[0] for load in loads_to_apply]
    snapshots_df = (
        crawls_df.filter(in_loads(loads_to_apply))
        .groupBy("icd_code", col("inserted_date").alias("valid_from"))
        .agg(F.min("code_description").alias("code_description"))
        .withColumn("listed_on", col("valid_from"))
    )
    replaced_partitions = [
        partition
        for partition in table.parts
        if partition.startswith(OPEN_PART) or not is_incremental
    ]
    if is_incremental:
        crawl_dates.insert(0, max(get_applied_loads(table)).split()[0])
        open_periods_df = table.read(replaced_partitions).withColumn(
            "listed_on", day(crawl_dates[0])
        )
        snapshots_df = snapshots_df.unionByName(
            open_periods_df.select(*snapshots_df.columns)
        )
    periods_df = build_validity_periods(
        snapshots_df, crawl_dates, key="icd_code", value="code_description"
    )
    partition_expr = when(col("is_current"), OPEN_PART).otherwise("settled")
    return publish_merge(
        table,
        table.stage_changes(periods_df, partition_expr, replaced_partitions),
        pending,
    )


def transactions_upsert_newest(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Upsert one row per transaction, so late-arriving or stale records never overwrite newer ones.

    The row with the latest modified date is kept, with ties broken by latest load, then greatest column values.
    Loads can therefore be applied in any order. Rows without an id go to ``quarantine.transactions_without_id``.
    """
    lake = lake or Lake.scratch(spark)
    table = lake.table("silver.transactions_newest")
    raw_df = read_entity(spark, source, "transactions")
    pending = pending_loads(table, raw_df, any_order=True)

    has_id = col("transactionid").isNotNull()
    missing_id_df = rebalance_for_write(raw_df.filter(in_loads(pending) & ~has_id))
    lake.table("quarantine.transactions_without_id").put(missing_id_df, load_label())
    audit_columns = {
        "first_load_ts": col("load_ts"),
        "deliveries": lit(1).cast("bigint"),
    }
    updates_df = raw_df.filter(has_id).withColumns(audit_columns)
    if not table.exists:
        table.create(updates_df.schema)
    changed_loads = {
        load: size for load, size in pending.items() if load in get_applied_loads(table)
    }
    for batch in filter(
        None,
        [
            changed_loads,
            *(
                {load: size}
                for load, size in pending.items()
                if load not in changed_loads
            ),
        ],
    ):
        upsert_aggregates(
            table,
            updates_df,
            batch,
            ["transactionid", "hospital"],
            _get_latest_per_transaction,
        )

    output_columns = [
        "patientid",
        "servicedate",
        "paiddate",
        "amount",
        "paidamount",
        "modifieddate",
        "load_ts",
    ]
    latest_df = table.read().select(
        "hospital", "transactionid", *output_columns, *audit_columns
    )
    return parse_typed_columns(latest_df, TRANSACTIONS, amount_type="double")


def _get_latest_per_transaction(contenders: DataFrame) -> DataFrame:
    """Return the latest row per transaction. Only rows with duplicate keys are shuffled and compared."""
    key, *value_columns = TRANSACTIONS.columns
    duplicates_df, unique_df = split_by_duplicate_keys(contenders, [key, "hospital"])
    sort_key = struct(
        parse_date("modifieddate").alias("changed_on"), "load_ts", *value_columns
    )
    deduplicated_df = (
        duplicates_df.withColumn("winner", sort_key)
        .groupBy(key, "hospital")
        .agg(
            F.max("winner").alias("winner"),
            F.min("first_load_ts").alias("first_load_ts"),
            F.sum("deliveries").alias("deliveries"),
        )
    )
    return (
        deduplicated_df.select("*", "winner.*")
        .select(*contenders.columns)
        .unionByName(unique_df)
    )
