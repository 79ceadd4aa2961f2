"""Pre-merge data quality checks for hospital extracts and claim file drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_arrays,
    size,
    struct,
    when,
)

from wardlake.functions.parsing import parse_amount, parse_date, parse_integer
from wardlake.operators.joins import lookup, split_by_duplicate_keys
from wardlake.operators.shaping import rebalance_for_write, union_all
from wardlake.plans.conform import failed_checks, is_quarantined
from wardlake.session import run_concurrently
from wardlake.sources.drops import split_fields
from wardlake.sources.extracts import read_entity, read_extract, parse_typed_columns
from wardlake.sources.inputs import read_input, validate_columns
from wardlake.sources.schemas import (
    ENCOUNTERS,
    EXTRACTS,
    INCREMENTAL_EXTRACTS,
    MAX_LENGTHS,
    PATIENTS_A,
    TRANSACTIONS,
    Extract,
    ColumnKind,
)
from wardlake.storage.lake import Lake, Source
from wardlake.storage.scratch import materialize

# The common schema of each entity that is merged by id.
_MERGED_EXTRACTS = (PATIENTS_A, ENCOUNTERS, TRANSACTIONS)
_PARSERS = {
    ColumnKind.DATE: parse_date,
    ColumnKind.AMOUNT: parse_amount,
    ColumnKind.INTEGER: parse_integer,
}
_LOAD_KEY = ("hospital", "load_ts")


class ConflictingLoadError(ValueError):
    """Raised when a load contains conflicting rows for the same id."""


def emr_schema_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the values that violate the hospitals' declared schemas, per load and column.

    The rules are 'missing', 'malformed', 'too_long' and, for the primary key, 'repeated_key'. An extract
    with missing or extra columns raises an error.
    """

    def count_violations(extract: Extract) -> DataFrame:
        validate_columns(spark, input_dir, extract.table)
        raw_df = read_extract(spark, input_dir, extract)
        violations_df = _count_invalid_values(raw_df, extract).unionByName(
            _count_duplicate_keys(raw_df, extract)
        )
        return violations_df.select(lit(extract.entity).alias("tablename"), "*")

    return union_all(run_concurrently(spark, count_violations, EXTRACTS)).filter(
        col("violations") > 0
    )


def merge_source_conflicts(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Find ids that are duplicated within a load, and the columns in which the duplicates differ.

    A merge would mark all of the duplicates as current. Run this first with ``strict`` to reject conflicting loads.
    """
    duplicates_df = union_all(
        _find_duplicate_ids(read_extract(spark, source, extract), extract)
        for extract in INCREMENTAL_EXTRACTS
    )
    if strict and (conflict := duplicates_df.filter(col("distinct_rows") > 1).first()):
        raise ConflictingLoadError(
            f"{conflict.tablename} of {conflict.hospital}, load {conflict.load_ts}: "
            f"the rows of {conflict.src_id} disagree in {conflict.differing_columns}"
        )
    return duplicates_df


def quarantine_report(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Report why source rows are quarantined, and how many were corrected by a later load.

    Invalid rows are written to ``quarantine.failed_rows`` with their raw values and the columns that failed.
    """
    invalid_dfs, valid_dfs = [], []
    for extract in _MERGED_EXTRACTS:
        raw_df = read_entity(spark, source, extract.entity)
        raw_values = map_from_arrays(
            lit(list(extract.columns)), array(*extract.columns)
        )
        typed_df = parse_typed_columns(
            raw_df.withColumn("raw_values", raw_values), extract
        )
        id_columns = [
            lit(extract.entity).alias("tablename"),
            *_LOAD_KEY,
            col(extract.key).alias("src_id"),
        ]
        checks = [
            when(is_failed, name)
            for name, is_failed in failed_checks(extract.entity).items()
        ]
        failed_columns = array_compact(array(*checks)).alias("failed_columns")
        is_invalid = is_quarantined(extract.entity)
        invalid_dfs.append(
            typed_df.filter(is_invalid).select(
                *id_columns, failed_columns, "raw_values"
            )
        )
        valid_dfs.append(typed_df.filter(~is_invalid).select(*id_columns))

    quarantined_df = (
        (lake or Lake.scratch(spark))
        .table("quarantine.failed_rows")
        .replace(rebalance_for_write(union_all(invalid_dfs)))
    )
    join_keys = ["src_id", "hospital", "tablename"]
    matching_valid_df = lookup(
        union_all(valid_dfs),
        quarantined_df.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    last_valid_load_df = matching_valid_df.groupBy(*join_keys).agg(
        F.max("load_ts").alias("last_good_load")
    )
    return (
        lookup(quarantined_df, last_valid_load_df, join_keys)
        .withColumn("failed_column", explode("failed_columns"))
        .groupBy("tablename", *_LOAD_KEY, "failed_column")
        .agg(
            count("*").alias("failed_rows"),
            count_if(col("last_good_load") > col("load_ts")).alias("repaired_rows"),
        )
    )


def claims_file_audit(
    spark: SparkSession, input_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Audit each claim file for malformed, empty and duplicate lines.

    Records with fewer or more fields than their header are copied to ``quarantine.claim_rejects``.
    """
    lines_df = read_input(spark, input_dir, "claim_lines")
    field_count = size(split_fields(col("line_text")))
    is_header = col("line_no") == 1
    is_record = ~is_header & (col("line_text") != "")
    file_stats_df = materialize(
        lines_df.groupBy("file_path", "load_ts").agg(
            F.max(when(is_header, field_count)).alias("header_fields"),
            count_if(is_record).alias("record_count"),
            count_if(~is_header & ~is_record).alias("empty_lines"),
        )
    )
    records_df = lines_df.filter(is_record)

    headers_df = file_stats_df.select("file_path", "header_fields")
    field_counts_df = lookup(
        records_df.withColumn("fields", field_count), headers_df, ["file_path"]
    )
    field_count_diff = col("fields") - col("header_fields")
    table = (lake or Lake.scratch(spark)).table("quarantine.claim_rejects")
    rejects_df = table.replace(
        rebalance_for_write(field_counts_df.filter(field_count_diff != 0))
    )
    reject_counts_df = rejects_df.groupBy("file_path").agg(
        count_if(field_count_diff < 0).alias("short_records"),
        count_if(field_count_diff > 0).alias("long_records"),
    )

    # Each distinct line counts as new only in the first file that contains it; all other records are duplicates.
    first_seen_df = records_df.groupBy("line_text").agg(
        F.min(struct("load_ts", "file_path")).alias("first")
    )
    new_counts_df = first_seen_df.groupBy("first.file_path").agg(
        count("*").alias("new_records")
    )
    audit_df = (
        file_stats_df.join(reject_counts_df, "file_path", "left")
        .join(new_counts_df, "file_path", "left")
        .fillna(0)
    )
    return audit_df.withColumn(
        "repeated_records", col("record_count") - col("new_records")
    ).drop("new_records")


def _count_invalid_values(df: DataFrame, extract: Extract) -> DataFrame:
    """Count violations of all of an extract's value rules in a single pass."""
    count_exprs = []
    for name, kind in extract.columns.items():
        rules = {"missing": isnull(name)}
        if kind in _PARSERS:
            rules["malformed"] = isnotnull(name) & isnull(_PARSERS[kind](name))
        else:
            rules["too_long"] = length(name) > MAX_LENGTHS[kind]
        count_exprs += [
            struct(lit(name), lit(rule), count_if(is_violated))
            for rule, is_violated in rules.items()
        ]
    load_counts_df = df.groupBy(*_LOAD_KEY).agg(array(*count_exprs).alias("counts"))
    return load_counts_df.select(
        *_LOAD_KEY, inline("counts").alias("column_name", "rule_name", "violations")
    )


def _count_duplicate_keys(df: DataFrame, extract: Extract) -> DataFrame:
    return df.groupBy(*_LOAD_KEY).agg(
        lit(extract.key).alias("column_name"),
        lit("repeated_key").alias("rule_name"),
        (count(extract.key) - count_distinct(extract.key)).alias("violations"),
    )


def _find_duplicate_ids(df: DataFrame, extract: Extract) -> DataFrame:
    """Find duplicate ids per load. Ids are counted first, so only the few duplicates need a full column comparison."""
    key, *value_columns = extract.columns
    key_columns = [key, *_LOAD_KEY]
    duplicates_df, _ = split_by_duplicate_keys(
        df.dropna(subset=key_columns), key_columns
    )
    distinct_rows_df = duplicates_df.groupBy(*df.columns).count()
    diff_exprs = [
        expr(
            f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        )
        for name in value_columns
    ]
    summary_df = distinct_rows_df.groupBy(
        lit(extract.entity).alias("tablename"), *_LOAD_KEY, col(key).alias("src_id")
    ).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_rows"),
        concat_ws(",", *diff_exprs).alias("differing_columns"),
    )
    return summary_df.filter(col("row_count") > 1)
