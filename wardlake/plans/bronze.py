"""Bronze layer: all raw source data, stored as Parquet without validating or transforming values.

Tables store each load in its own partitions and record its size, so later runs read only new or changed loads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    length,
    lit,
    when,
)

from wardlake.functions.logic import map_lookup
from wardlake.functions.parsing import moment
from wardlake.functions.quoting import quote_identifier
from wardlake.operators.loads import in_loads, label_of, load_label, count_rows_by_load
from wardlake.operators.shaping import empty_dataframe, union_all
from wardlake.plans.loading import (
    get_applied_loads,
    find_changed_loads,
    merge_load_markers,
)
from wardlake.session import run_concurrently
from wardlake.sources.drops import (
    CLAIM_COLUMNS,
    CPT_COLUMNS,
    read_claim_drop,
    read_cpt_drop,
)
from wardlake.sources.extracts import read_raw_extract, read_extract
from wardlake.sources.inputs import (
    get_load_sizes,
    is_landed,
    read_input,
    validate_columns,
)
from wardlake.sources.landing import write_landed
from wardlake.sources.registries import ICD_ROOT_URL, read_icd_crawl, read_npi_entries
from wardlake.sources.schemas import EXTRACTS, Extract
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import new_scratch_path

_EVOLUTION_REPORT_SCHEMA = """load_ts timestamp_ntz, column_name string, first_load_ts timestamp_ntz,
    files_with_column bigint, row_count bigint, filled_values bigint"""


def copy_new_sets(
    spark: SparkSession, input_dir: str, lake: Lake, *, extract: Extract
) -> DataFrame:
    """Ingest an extract's hospital loads that are missing from bronze or have gained files since ingestion.

    Each overwrites only its own partition. An extract that lacks the declared columns is rejected.
    """
    validate_columns(spark, input_dir, extract.table)
    table = lake.table(f"bronze.{extract.table}")
    group_by = [] if extract.hospital else ["hospital"]
    pending = find_changed_loads(
        table, get_load_sizes(spark, input_dir, extract.table, by=group_by)
    )
    if table.exists and not pending:
        return table.read()
    raw_df = read_raw_extract(
        spark, input_dir, extract, {load_key.partition("/")[0] for load_key in pending}
    )
    if table.parts:
        raw_df = raw_df.filter(concat_ws("/", "load_ts", *group_by).isin(list(pending)))
    return table.put(raw_df, _file_set_name(), loads=merge_load_markers(table, pending))


def bronze_emr_extracts(
    spark: SparkSession, input_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest both hospitals' CSV extracts into bronze and return a column profile of the stored data.

    Each hospital and load is one Parquet partition, which a rerun overwrites. Extracts supplied as Parquet are
    first written to a landing directory as CSV files.

    The profile has one row per entity, hospital, load and column. It is computed from the stored data, so it
    can be reconciled with the sender's control totals to verify that ingestion changed no values.
    """
    lake = lake or Lake.scratch(spark)

    def ingest_extract(extract: Extract) -> DataFrame:
        landing_dir = input_dir
        if not is_landed(spark, input_dir, extract.table):
            validate_columns(spark, input_dir, extract.table)
            landing_dir = new_scratch_path(spark, "landing")
            write_landed(
                read_extract(spark, input_dir, extract),
                f"{landing_dir}/{extract.table}",
            )
        stored_df = lake.table(f"bronze.{extract.table}").put(
            read_extract(spark, landing_dir, extract), _file_set_name()
        )
        unpivoted_df = stored_df.unpivot(
            ["hospital", "load_ts"], list(extract.columns), "column_name", "value"
        )
        return unpivoted_df.withColumn("tablename", lit(extract.entity))

    profile_keys = ["tablename", "hospital", "load_ts", "column_name"]
    value_counts_df = (
        union_all(run_concurrently(spark, ingest_extract, EXTRACTS))
        .groupBy(*profile_keys, "value")
        .count()
    )
    return value_counts_df.groupBy(*profile_keys).agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("value").isNotNull(), col("count")).otherwise(0)).alias(
            "filled_values"
        ),
        count("value").alias("distinct_values"),
        coalesce(F.sum(length("value") * col("count")), lit(0)).alias(
            "total_characters"
        ),
    )


def bronze_claims(
    spark: SparkSession, input_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest all claim files into one table, tagging each record with the hospital in its file path.

    The table also stores each record's file path and load, plus any columns added by a sender. It mirrors the
    input directory exactly, but unchanged loads are not parsed again.
    """
    table = (lake or Lake.scratch(spark)).table("bronze.claims")
    load_sizes = get_load_sizes(spark, input_dir, "claim_lines")
    if not table.exists or load_sizes != get_applied_loads(table):
        pending = find_changed_loads(table, load_sizes)
        batch = read_claim_drop(
            read_input(spark, input_dir, "claim_lines", pending),
            stored=table.schema.names,
        )
        stale_partitions = table.parts.keys() - map(
            label_of, load_sizes.keys() - pending.keys()
        )
        table.publish(
            table.stage(batch.records, load_label()),
            drop=stale_partitions,
            widen=True,
            loads=load_sizes,
        )
    return table.read().select(*CLAIM_COLUMNS, "datasource")


def claims_schema_evolution(
    spark: SparkSession, input_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Overwrite the latest-claims table with each load in turn, merging schemas so that no column is lost.

    Returns a schema drift report with one row per load and table column as of that load: when the column first
    appeared, how many of the load's files contain it, and its non-null count.
    """
    table = (lake or Lake.scratch(spark)).table("bronze.claims_latest")
    lines_df = read_input(spark, input_dir, "claim_lines")
    first_load_by_column, stored_names = {}, {}
    report_dfs = [empty_dataframe(spark, _EVOLUTION_REPORT_SCHEMA)]
    for load in count_rows_by_load(lines_df):
        batch = read_claim_drop(
            lines_df.filter(in_loads([load])), expected=(), stored=table.schema.names
        )
        stored_df = table.replace(batch.records, widen=True)
        first_load_by_column = (
            dict.fromkeys(batch.files_with_column, load) | first_load_by_column
        )
        stored_names |= batch.stored_as

        count_exprs = [
            expr
            for name in first_load_by_column
            for expr in (lit(name), count(quote_identifier(stored_names[name])))
        ]
        profile_df = stored_df.agg(
            count("*").alias("row_count"), create_map(*count_exprs).alias("filled")
        )
        column_name = col("column_name")
        report_df = profile_df.select(
            "row_count", explode("filled").alias("column_name", "filled_values")
        )
        lineage_cols = {
            "load_ts": moment(load),
            "first_load_ts": map_lookup(column_name, first_load_by_column).cast(
                "timestamp_ntz"
            ),
            "files_with_column": coalesce(
                map_lookup(column_name, batch.files_with_column).cast("bigint"), lit(0)
            ),
        }
        report_dfs.append(report_df.withColumns(lineage_cols))
    return union_all(report_dfs)


def bronze_cpt_codes(
    spark: SparkSession, input_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest the CPT procedure code files, normalising column names to lower case without spaces."""
    lake = lake or Lake.scratch(spark)
    records_df = read_cpt_drop(read_input(spark, input_dir, "cpt_lines")).records
    return lake.table("bronze.cpt_codes").replace(records_df).select(*CPT_COLUMNS)


def bronze_icd_codes(
    spark: SparkSession,
    input_dir: str,
    lake: Lake | None = None,
    *,
    root_url: str = ICD_ROOT_URL,
) -> DataFrame:
    """Traverse each saved crawl of the ICD hierarchy and ingest its leaf codes, one Parquet partition per load.

    A followed link with no saved document leaves its subtree missing; ``audit.icd_dead_links`` lists these links.
    """
    lake = lake or Lake.scratch(spark)
    table = lake.table("bronze.icd_codes")
    dead_links_table = lake.table("audit.icd_dead_links")
    load_sizes = get_load_sizes(spark, input_dir, "icd_responses")
    pending = (
        find_changed_loads(table, load_sizes)
        if table.notes.get("root_url") == root_url
        else load_sizes
    )
    if pending or not table.exists:
        crawl = read_icd_crawl(spark, input_dir, root_url, pending)
        pending_partitions = list(map(label_of, pending))
        dead_links_table.publish(
            dead_links_table.stage(crawl.dead_links, load_label()),
            drop=pending_partitions,
        )
        staged = table.stage(crawl.codes, load_label())
        table.publish(
            staged,
            drop=pending_partitions,
            loads=merge_load_markers(table, pending),
            root_url=root_url,
        )
    return table.read().drop("load_ts")


def bronze_npi_extract(
    spark: SparkSession, input_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Flatten saved provider search and detail responses into one Parquet partition per load.

    ``bronze.npi_latest`` is overwritten with the latest partition. An empty crawl writes nothing, so a
    registry outage never erases existing data.
    """
    lake = lake or Lake.scratch(spark)
    table = lake.table("bronze.npi_extract")
    latest_table = lake.table("bronze.npi_latest")
    pending = find_changed_loads(
        table,
        get_load_sizes(
            spark, input_dir, "npi_search_responses", "npi_detail_responses"
        ),
    )
    if pending or not table.exists:
        table.put(
            read_npi_entries(spark, input_dir, pending),
            load_label(),
            loads=merge_load_markers(table, pending),
        )
    latest_partition = max(table.parts, default=None)
    if (
        latest_partition
        and latest_table.notes.get("made_from") != table.parts[latest_partition]
    ):
        latest_table.replace(
            table.read([latest_partition]), made_from=table.parts[latest_partition]
        )
    return table.read().drop("load_ts")


def _file_set_name() -> Column:
    return concat_ws("-", "hospital", load_label())
