"""Approximate aggregations using bounded-size sketches, where exact results would shuffle a whole table."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    concat_ws,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from wardlake.functions.parsing import parse_date
from wardlake.operators.shaping import union_all
from wardlake.sources.extracts import read_charges, read_entity, read_extract
from wardlake.sources.schemas import EXTRACTS, Extract
from wardlake.storage.lake import Lake, Source

MONITORED_COLUMNS = ("patientid", "providerid", "payorid", "procedurecode", "icdcode")

# 2^13 HyperLogLog registers: at most 8 KB per sketch and a standard error of about 1.1%.
_REGISTER_BITS = 13
# A percentile's rank error is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 2_000
_SALT_BUCKETS = 256


def approx_distinct_patients(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Estimate distinct patients by hospital, department and month, with subtotals and a grand total.

    One HyperLogLog sketch per hospital, department and month is stored in ``reporting.patient_sketches``; the
    higher rollup levels are unions of the stored sketches.
    """
    rollup_cols = ["hospital", "deptid", "service_month"]
    transactions_df = read_entity(spark, source, "transactions").filter(
        col("patientid").isNotNull()
    )
    with_month_df = transactions_df.withColumn(
        "service_month", trunc(parse_date("servicedate"), "month")
    )
    partial_df = _group_with_salt(with_month_df, *rollup_cols).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(concat_ws("/", "hospital", "patientid"), _REGISTER_BITS).alias(
            "patients"
        ),
    )
    merge_exprs = [
        F.sum("row_count").alias("row_count"),
        hll_union_agg("patients").alias("patients"),
    ]
    table = (lake or Lake.scratch(spark)).table("reporting.patient_sketches")
    sketches_df = table.replace(partial_df.groupBy(*rollup_cols).agg(*merge_exprs))

    rollup_df = sketches_df.rollup(*rollup_cols).agg(
        (len(rollup_cols) - bit_count(grouping_id())).alias("rollup_level"),
        *merge_exprs,
    )
    estimate = hll_sketch_estimate("patients").alias("patients_estimate")
    return rollup_df.select("rollup_level", *rollup_cols, "row_count", estimate)


def approx_charge_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate price percentiles by hospital and procedure, plus a row per hospital with a null procedure code."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    charges_df = read_charges(spark, source, "procedurecode", "amount")
    priced_df = charges_df.filter(
        col("procedurecode").isNotNull() & (col("amount") > 0)
    )
    percentiles = percentile_approx(
        col("amount").cast("double"), list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    grouped = priced_df.groupingSets(
        [["hospital", "procedurecode"], ["hospital"]], "hospital", "procedurecode"
    )
    return grouped.agg(
        count("*").alias("charge_lines"),
        *[percentiles[index].alias(name) for index, name in enumerate(quantiles)],
    )


def approx_frequent_values(
    spark: SparkSession, source: Source, *, min_share: float = 0.01
) -> DataFrame:
    """Find the most frequent patients, providers, payors, procedures and diagnoses in the transaction feed.

    Values that occur in at least ``min_share`` of all rows are always reported; values below half that share
    never are. These heavy hitters are the keys likely to cause skew.
    """
    transactions_df = read_entity(spark, source, "transactions")
    total_rows = transactions_df.count()
    # The sketch's error is under 3.5 / max_items as a fraction of the rows, which here is a tenth of min_share.
    threshold = 0.75 * min_share
    max_items = int(35 / min_share)
    sketches = [
        expr(f"approx_top_k_accumulate({name}, {max_items})").alias(name)
        for name in MONITORED_COLUMNS
    ]
    partial_df = _group_with_salt(transactions_df, "hospital").agg(*sketches)
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items}), {int(2 / min_share)})"
    )
    return (
        partial_df.unpivot(
            ["hospital"], list(MONITORED_COLUMNS), "column_name", "sketch"
        )
        .groupBy("column_name", "hospital")
        .agg(top_k.alias("leaders"))
        .select(
            "column_name",
            "hospital",
            inline("leaders").alias("item_value", "rows_estimate"),
        )
        .filter(
            col("item_value").isNotNull()
            & (col("rows_estimate") >= threshold * total_rows)
        )
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )


def approx_load_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column of every load in one pass, and compare its null rate with the previous load's."""
    partial_df = union_all(
        _build_partial_profiles(read_extract(spark, source, extract), extract)
        for extract in EXTRACTS
    )
    null_share = F.sum("nulls") / F.sum("rows")
    window = Window.partitionBy("table_name", "column_name").orderBy("load_ts")
    return partial_df.groupBy("table_name", "load_ts", "column_name").agg(
        F.sum("rows").alias("row_count"),
        null_share.alias("null_share"),
        lag(null_share).over(window).alias("previous_null_share"),
        F.max("max_length").alias("max_length"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def _build_partial_profiles(df: DataFrame, extract: Extract) -> DataFrame:
    def profile_column(name: str) -> Column:
        # Hash values first: the sketch ignores empty strings, which count as a distinct value here.
        return expr(
            f"""named_struct(
                'column_name', '{name}',
                'rows', count(*),
                'nulls', count(*) - count({name}),
                'max_length', max(length({name})),
                'sketch', hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), {_REGISTER_BITS}))"""
        )

    partial_df = _group_with_salt(df, "load_ts").agg(
        array(*map(profile_column, extract.columns)).alias("columns")
    )
    return partial_df.select(
        lit(extract.table).alias("table_name"), "load_ts", inline("columns")
    )


def _group_with_salt(df: DataFrame, *group_cols: str) -> GroupedData:
    """Group by a salted key, so that no single task has to merge a group's sketches from every input split."""
    return df.withColumn("lane", spark_partition_id() % _SALT_BUCKETS).groupBy(
        *group_cols, "lane"
    )
