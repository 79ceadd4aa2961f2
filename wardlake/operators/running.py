"""Running totals and previous-row (lag) values for groups that are too large for one task.

A plain window sorts an entire group in one task. These operators split each group into consecutive range
*buckets*, aggregate each bucket, and prepend the aggregate of all earlier buckets to each one as a carry-in row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from wardlake.storage.scratch import materialize


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_col: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Add the sum of ``value`` up to and including each row; ``order_by`` must be unique within a group.

    Pass ``bucket`` if the sort key has a natural coarser granularity that bounds the rows per bucket. This
    skips the range partitioning step.
    """
    bucketed_df = (
        _assign_range_buckets(df, group_by, order_by)
        if bucket is None
        else df.withColumn("_slice", bucket)
    )
    return _cumulative_aggregate(
        bucketed_df, group_by, order_by, col(value), F.sum, output_col, last_row=0
    )


def with_previous_row(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the previous row as a struct, null for a group's first row; ``order_by`` must be unique within a group."""
    other_cols = [
        column for column in df.columns if column not in (*group_by, *order_by)
    ]
    bucketed_df = _assign_range_buckets(df, group_by, order_by)
    return _cumulative_aggregate(
        bucketed_df,
        group_by,
        order_by,
        struct(*order_by, *other_cols),
        F.max,
        output_col,
        last_row=-1,
    )


def _assign_range_buckets(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign rows to range buckets of similar size, materialized because the bounds are nondeterministic."""
    return materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )


def _cumulative_aggregate(
    bucketed_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    agg_func: Callable[[str], Column],
    output_col: str,
    last_row: int,
) -> DataFrame:
    """Aggregate ``value`` with ``agg_func`` from the start of the group to offset ``last_row`` from each row."""
    values_df = bucketed_df.withColumns({output_col: value, "_is_row": lit(True)})
    prior_buckets_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_df = (
        values_df.groupBy(*group_by, "_slice")
        .agg(agg_func(output_col).alias(output_col))
        .withColumns(
            {
                output_col: agg_func(output_col).over(prior_buckets_window),
                "_is_row": lit(False),
            }
        )
        .filter(col(output_col).isNotNull())
    )
    bucket_window = Window.partitionBy(*group_by, "_slice").orderBy(
        "_is_row", *order_by
    )
    return (
        values_df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumn(
            output_col,
            agg_func(output_col).over(
                bucket_window.rowsBetween(Window.unboundedPreceding, last_row)
            ),
        )
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )
