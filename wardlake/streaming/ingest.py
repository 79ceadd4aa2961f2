"""Streaming ingestion of new files into the bronze and silver layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, count, lower, sha2, to_json, unhex

from wardlake.functions.logic import map_lookup
from wardlake.functions.money import total
from wardlake.functions.parsing import parse_amount, parse_date
from wardlake.operators.loads import checksum, load_label
from wardlake.plans import conform
from wardlake.plans.loading import merge_into_history
from wardlake.sources.drops import read_claim_drop
from wardlake.sources.inputs import stream_input
from wardlake.sources.landing import with_line_numbers
from wardlake.sources.schemas import TRANSACTIONS
from wardlake.storage.lake import Lake
from wardlake.streaming.runner import Batch, run_available_now


def stream_claims_ingest(
    spark: SparkSession, input_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Append each new claim file to bronze exactly once, parsing it by its own header and allowing new columns.

    Returns record counts and claimed amounts for the whole table, by file and status.
    """
    lake = lake or Lake.scratch(spark)
    table_name = "bronze.claims_feed"

    def append_records(batch: Batch) -> None:
        claim_drop = read_claim_drop(
            with_line_numbers(batch.keep()), stored=lake.table(table_name).schema.names
        )
        batch.append(table_name, claim_drop.records)

    run_available_now(
        stream_input(spark, input_dir, "claim_lines"),
        lake,
        "claims_ingest",
        append_records,
    )
    return (
        lake.read(table_name)
        .groupBy("file_path", lower("Claim_Status").alias("claim_status"), "datasource")
        .agg(
            count("*").alias("record_count"),
            count("Denial_Reason").alias("with_reason"),
            total(parse_amount("Claim_Amount")).alias("claimed"),
        )
    )


def stream_encounters_history(
    spark: SparkSession, input_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge new loads into the silver encounter history and return the table.

    Each hospital's delivery for a load is stored in ``bronze.encounter_feed``, keyed by its checksum. Duplicate
    deliveries are skipped, while other rows are added to their load however late they arrive. The result therefore
    matches ``silver_encounters`` regardless of how the loads were batched or replayed.
    """
    lake = lake or Lake.scratch(spark)
    table_name = "silver.encounters"

    def merge_loads(batch: Batch) -> None:
        feed_table = lake.table("bronze.encounter_feed")
        batch_df = batch.keep()
        delivery_key = concat_ws("-", "hospital", load_label())
        checksums = (
            batch_df.groupBy(delivery_key).agg(checksum(batch_df.columns)).collect()
        )
        partition = map_lookup(
            delivery_key,
            {
                key: f"{key}-{digest}"
                for key, digest in checksums
                if f"{key}-{digest}" not in feed_table.parts
            },
        )
        delivered_df = feed_table.put(batch_df.filter(partition.isNotNull()), partition)
        merge_into_history(
            lake.table(table_name),
            conform.ENCOUNTER_HISTORY,
            conform.conform_encounters(delivered_df),
        )

    run_available_now(
        stream_input(spark, input_dir, "emr_encounters"),
        lake,
        "encounters_history",
        merge_loads,
    )
    return lake.read(table_name)


def stream_transactions_dedup(
    spark: SparkSession, input_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Deduplicate transaction rows across batches, recording the load in which each row first appeared.

    A SHA-256 digest stored with each row identifies duplicates however late they arrive. Returns version
    counts and charged amounts for all rows appended so far, by hospital, load and department.
    """
    lake = lake or Lake.scratch(spark)
    table_name = "bronze.transaction_versions"
    dedup_columns = [*TRANSACTIONS.columns, "hospital"]
    modified_date = parse_date("modifieddate")

    def append_new_versions(batch: Batch) -> None:
        distinct_df = batch.rows.groupBy(*dedup_columns).agg(
            F.min("load_ts").alias("first_load_ts")
        )
        versions_df = distinct_df.withColumn(
            "digest", unhex(sha2(to_json(array(*dedup_columns)), 256))
        )
        existing_df = batch.earlier(
            table_name,
            ["transactionid", "hospital"],
            like=versions_df,
            days=[modified_date],
        )
        batch.append(
            table_name,
            versions_df.join(existing_df, "digest", "left_anti"),
            modified_date,
        )

    run_available_now(
        stream_input(spark, input_dir, "emr_transactions"),
        lake,
        "transactions_dedup",
        append_new_versions,
    )
    return (
        lake.read(table_name)
        .groupBy("hospital", "first_load_ts", "deptid")
        .agg(
            count("*").alias("version_count"),
            total(parse_amount("amount")).alias("charged"),
        )
    )
