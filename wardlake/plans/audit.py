"""The load audit log, and the incremental copy that reads its watermarks from that log."""

from itertools import product

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from wardlake.functions.keys import DATASOURCES, datasource
from wardlake.functions.logic import map_lookup
from wardlake.functions.parsing import parse_date
from wardlake.operators.loads import in_loads, label_of, month_label
from wardlake.operators.shaping import literal_dataframe, union_all
from wardlake.session import run_concurrently
from wardlake.sources.extracts import read_extract
from wardlake.sources.schemas import ENTITIES, EXTRACTS, INCREMENTAL_EXTRACTS, Extract
from wardlake.storage.lake import Lake, Source, Table

LOG_SCHEMA = """id bigint, data_source string, tablename string, numberofrowscopied bigint,
    watermarkcolumnname string, loaddate timestamp_ntz"""
COPY_LOG_SCHEMA = (
    f"{LOG_SCHEMA}, watermark timestamp_ntz, rows_behind bigint, rows_undated bigint"
)

# All hospital and entity combinations that can have a log entry for a load.
_FEEDS = [
    f"{source}/{entity}" for source, entity in product(DATASOURCES.values(), ENTITIES)
]

# Unique key of a log entry: (data source, entity, load).
LogEntryKey = tuple[str, str, str]


class LoadLog:
    """An append-only table with one entry per hospital, entity and load; created if it does not exist."""

    def __init__(self, table: Table, columns: str = LOG_SCHEMA):
        self.table = table
        if not table.exists:
            table.create(StructType.fromDDL(columns))

    def entries(self) -> set[LogEntryKey]:
        return _collect_entry_keys(self.table.read())

    def append(self, entries_df: DataFrame) -> None:
        """Append entries, if any. IDs derive from the load timestamp, so they follow load order, not insert order."""
        microseconds = expr(
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01 00:00:00', loaddate)"
        )
        feed_index = array_position(
            lit(_FEEDS), concat_ws("/", "data_source", "tablename")
        )
        with_ids_df = entries_df.withColumn(
            "id", microseconds * len(_FEEDS) + feed_index
        ).select(*self.table.schema.names)
        # A load has at most ten entries, so write them to a single file.
        staged = self.table.stage_changes(
            with_ids_df.repartition(1), month_label("loaddate")
        )
        if staged.parts:
            self.table.publish(staged)


def audit_load_log(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Log the number of rows copied per load, hospital and entity, and return the full log.

    Existing entries are never updated or duplicated, even if another file is later added to their load.
    """
    log = LoadLog((lake or Lake.scratch(spark)).table("audit.load_logs"))
    entries_df = union_all(
        _to_log_entries(read_extract(spark, source, extract), extract)
        for extract in EXTRACTS
    )
    counts_df = entries_df.groupBy(*entries_df.columns).agg(
        count("*").alias("numberofrowscopied")
    )
    log.append(
        counts_df.join(
            log.table.read(), ["data_source", "tablename", "loaddate"], "left_anti"
        )
    )
    return log.table.read()


def incremental_watermark_copy(
    spark: SparkSession, input_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Copy to bronze only the rows changed since the last logged load, and count the skipped rows.

    A hospital's first load of an entity is a full copy. Later loads skip late-arriving rows (``rows_behind``)
    and rows without a valid change date (``rows_undated``), an inherent trade-off of watermark-based loading.

    A load is logged only after its rows are written, and writing it again overwrites them, so a restart neither
    loses nor duplicates rows.
    """
    lake = lake or Lake.scratch(spark)
    log = LoadLog(lake.table("audit.copy_logs"), COPY_LOG_SCHEMA)
    extract_dfs = {
        extract: read_extract(spark, input_dir, extract)
        for extract in INCREMENTAL_EXTRACTS
    }
    source_keys = _collect_entry_keys(
        union_all(_to_log_entries(df, extract) for extract, df in extract_dfs.items())
    )
    pending_keys = source_keys - log.entries()
    for load in sorted({load for _, _, load in pending_keys}):
        feeds = {
            (source_id, entity)
            for source_id, entity, load_ts in pending_keys
            if load_ts == load
        }
        pending_extracts = [
            extract
            for extract in extract_dfs
            if any(
                (DATASOURCES[hospital], extract.entity) in feeds
                for hospital in extract.hospitals
            )
        ]
        _copy_load(
            {extract: extract_dfs[extract] for extract in pending_extracts},
            load,
            lake,
            log,
        )

    hospital_by_source = {
        source_id: hospital for hospital, source_id in DATASOURCES.items()
    }
    return log.table.read().select(
        "tablename",
        map_lookup(col("data_source"), hospital_by_source).alias("hospital"),
        col("loaddate").alias("load_ts"),
        "watermark",
        (col("numberofrowscopied") + col("rows_behind") + col("rows_undated")).alias(
            "rows_offered"
        ),
        col("numberofrowscopied").alias("rows_copied"),
        "rows_behind",
        "rows_undated",
    )


def _copy_load(
    extract_dfs: dict[Extract, DataFrame], load: str, lake: Lake, log: LoadLog
) -> None:
    logged_keys = log.entries()

    def copy_extract(extract: Extract) -> list[dict]:
        logged_loads = sorted(
            (load_ts, source_id)
            for source_id, entity, load_ts in logged_keys
            if entity == extract.entity and load_ts <= load
        )
        completed_sources = [
            source_id for load_ts, source_id in logged_loads if load_ts == load
        ]
        watermarks = {source_id: load_ts for load_ts, source_id in logged_loads}
        watermark = map_lookup(datasource(), watermarks).cast("timestamp_ntz")
        changed_at = parse_date(extract.watermark.lower()).cast("timestamp_ntz")
        # True for rows to copy, false for rows behind the watermark, null for rows without a change date.
        should_copy = watermark.isNull() | (changed_at > watermark)
        metric_conditions = {
            "numberofrowscopied": should_copy,
            "rows_behind": ~should_copy,
            "rows_undated": should_copy.isNull(),
        }
        metric_exprs = [
            struct(
                *(
                    count_if(condition & (datasource() == source_id)).alias(name)
                    for name, condition in metric_conditions.items()
                )
            ).alias(source_id)
            for source_id in DATASOURCES.values()
        ]

        # Collect the row counts during the write so the load is scanned only once.
        observation = Observation()
        load_df = (
            extract_dfs[extract]
            .filter(in_loads([load]) & ~datasource().isin(completed_sources))
            .observe(observation, *metric_exprs)
        )
        partition_expr = concat("hospital", lit(f"-{label_of(load)}"))
        lake.table(f"bronze.{extract.table}_changes").put(
            load_df.filter(should_copy), partition_expr
        )
        base_entry = {
            "tablename": extract.entity,
            "watermarkcolumnname": extract.watermark,
            "loaddate": load,
        }
        return [
            base_entry
            | {"data_source": source_id, "watermark": watermarks.get(source_id)}
            | metrics.asDict()
            for source_id, metrics in observation.get.items()
            if any(metrics)
        ]

    entries = [
        entry
        for extract_entries in run_concurrently(lake.spark, copy_extract, extract_dfs)
        for entry in extract_entries
    ]
    log.append(literal_dataframe(lake.spark, entries, COPY_LOG_SCHEMA))


def _to_log_entries(df: DataFrame, extract: Extract) -> DataFrame:
    """Map each source row to the log entry it is counted under."""
    return df.select(
        datasource().alias("data_source"),
        lit(extract.entity).alias("tablename"),
        lit(extract.watermark).cast("string").alias("watermarkcolumnname"),
        col("load_ts").alias("loaddate"),
    )


def _collect_entry_keys(df: DataFrame) -> set[LogEntryKey]:
    """Collect the distinct log entry keys to the driver. There are at most ten per load."""
    keys_df = df.select("data_source", "tablename", "loaddate").distinct()
    return set(
        map(
            tuple,
            keys_df.withColumn("loaddate", col("loaddate").cast("string")).collect(),
        )
    )
