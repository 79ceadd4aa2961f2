"""Silver layer: conform both hospitals to one typed schema, flag invalid rows and track change history.

Full snapshots overwrite their table. All other data is merged incrementally and idempotently, so these jobs
can be rerun whenever new or late-arriving data lands. Row-level transformations are defined in ``conform``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlake.operators.loads import in_loads, label_of, load_label
from wardlake.plans import conform
from wardlake.plans.bronze import bronze_cpt_codes, bronze_icd_codes, bronze_npi_extract
from wardlake.plans.loading import (
    DEFAULT_RUN_TIME,
    merge_load_markers,
    merge_into_history,
    pending_crawls,
    is_backfill,
    resolve_upstream_table,
)
from wardlake.sources.extracts import (
    list_bronze_folders,
    get_latest_records_table,
    read_entity,
    read_latest_records,
)
from wardlake.sources.schemas import get_entity_extracts
from wardlake.storage.lake import Lake, Source


def silver_departments(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Overwrite the department table with each hospital's latest snapshot, using global keys.

    Duplicate rows are kept. Rows missing an id or a name are quarantined.
    """
    table = (lake or Lake.scratch(spark)).table("silver.departments")
    return table.replace(
        conform.conform_departments(read_entity(spark, source, "departments"))
    )


def silver_providers(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Overwrite the provider table with each hospital's latest snapshot, deduplicated.

    Rows missing an id or a department are quarantined. ``providers_snapshot_diff`` shows what a refresh changed.
    """
    table = (lake or Lake.scratch(spark)).table("silver.providers")
    return table.replace(
        conform.conform_providers(read_entity(spark, source, "providers"))
    )


def silver_patients(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Conform both hospitals' patient schemas and merge the records into an SCD Type 2 history.

    Addresses and names change, and a bill must be traceable to the data known at the time. Rows missing
    an id, a birth date or a first name are quarantined.
    """
    table = (lake or Lake.scratch(spark)).table("silver.patients")
    conformed_df = conform.conform_patients(read_entity(spark, source, "patients"))
    return merge_into_history(table, conform.PATIENT_HISTORY, conformed_df)


def silver_encounters(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Merge both hospitals' encounters into an SCD Type 2 history.

    Visits are corrected retroactively, and the history records when. Rows missing an id or a patient are quarantined.
    """
    table = (lake or Lake.scratch(spark)).table("silver.encounters")
    conformed_df = conform.conform_encounters(read_entity(spark, source, "encounters"))
    return merge_into_history(table, conform.ENCOUNTER_HISTORY, conformed_df)


def silver_transactions(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Merge both hospitals' charge lines into an SCD Type 2 history.

    Payments and corrections arrive as updates to a line, so the history is the ledger's audit trail. Rows
    missing an id, an encounter, a patient or a visit date are quarantined.
    """
    table = (lake or Lake.scratch(spark)).table("silver.transactions")
    conformed_df = conform.conform_transactions(
        read_entity(spark, source, "transactions")
    )
    return merge_into_history(table, conform.TRANSACTION_HISTORY, conformed_df)


def silver_last_delivered(
    spark: SparkSession,
    source: Source,
    lake: Lake | None = None,
    *,
    entity: str = "transactions"
) -> DataFrame:
    """Materialize the latest record for each id, as raw strings, so reports do not have to recompute it.

    Reports on a lake use this table only while bronze is unchanged since it was built. After a new load
    they fall back to bronze until this job is rerun, so they never read stale data.
    """
    _, *value_columns = get_entity_extracts(entity)[0].columns
    bronze_folders = (
        list_bronze_folders(source, entity) if isinstance(source, Lake) else None
    )
    latest_df = read_latest_records(spark, source, entity, *value_columns)
    return get_latest_records_table(lake or Lake.scratch(spark), entity).replace(
        latest_df, made_from=bronze_folders
    )


def silver_cpt_codes(
    spark: SparkSession,
    source: Source,
    lake: Lake | None = None,
    *,
    run_time: str = DEFAULT_RUN_TIME
) -> DataFrame:
    """Rebuild the procedure code table, flagging records without a code or a description."""
    lake = lake or Lake.scratch(spark)
    codes_df = resolve_upstream_table(
        bronze_cpt_codes, "bronze.cpt_codes", spark, source, lake
    )
    return lake.table("silver.cpt_codes").replace(conform.cpt_codes(codes_df, run_time))


def silver_icd_codes(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Upsert each diagnosis code crawl: insert new codes, and overwrite and expire those whose description changed.

    Codes with conflicting descriptions within one crawl are written to ``audit.icd_conflicts``. An expired code
    never reappears in gold; ``icd_codes_versioned`` maintains a history in which it stays current.
    """
    lake = lake or Lake.scratch(spark)
    table = lake.table("silver.icd_codes")
    crawls_df = ingest_icd_crawls(spark, source, lake)
    pending = pending_crawls(table, crawls_df)
    if table.exists and not pending:
        return table.read()

    incoming_df = crawls_df.filter(in_loads(pending))
    conflicts_table = lake.table("audit.icd_conflicts")
    conflicts_table.publish(
        conflicts_table.stage(
            _find_conflicting_descriptions(incoming_df), load_label()
        ),
        drop=map(label_of, pending),
    )
    # The table does not retain previous descriptions, so a backfill requires replaying all crawls.
    is_incremental = table.exists and not is_backfill(table, pending)
    merged_df = (
        conform.icd_codes(incoming_df, table.read())
        if is_incremental
        else conform.icd_codes(crawls_df)
    )
    return table.replace(merged_df, loads=merge_load_markers(table, pending))


def silver_npi_extract(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Merge the provider registry crawls into an SCD Type 2 history."""
    lake = lake or Lake.scratch(spark)
    conformed_df = conform.conform_npi_entries(
        resolve_upstream_table(
            bronze_npi_extract, "bronze.npi_extract", spark, source, lake
        )
    )
    return merge_into_history(
        lake.table("silver.npi_extract"),
        conform.NPI_HISTORY,
        conformed_df,
        pending_crawls,
    )


def ingest_icd_crawls(spark: SparkSession, source: Source, lake: Lake) -> DataFrame:
    """Return the bronze diagnosis codes with a ``load_ts`` that groups same-day crawls into one load."""
    codes_df = resolve_upstream_table(
        bronze_icd_codes, "bronze.icd_codes", spark, source, lake
    )
    return codes_df.withColumn("load_ts", col("inserted_date").cast("timestamp_ntz"))


def _find_conflicting_descriptions(codes_df: DataFrame) -> DataFrame:
    descriptions_df = codes_df.groupBy("load_ts", "icd_code").agg(
        F.min("code_description").alias("smallest_description"),
        F.max("code_description").alias("greatest_description"),
    )
    return descriptions_df.filter(
        col("smallest_description") != col("greatest_description")
    )
