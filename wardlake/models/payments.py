"""Predict the expected payment for a charge.

Payors pay a contracted fraction of the charge that depends on the amount type. The model is the median paid
ratio per payor and amount type, which minimises absolute error and is robust to overpayments. Groups with
too few examples fall back to progressively coarser groupings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    grouping,
    lit,
    percentile_approx,
    when,
)

from wardlake.functions.money import safe_divide
from wardlake.functions.parsing import day
from wardlake.operators.joins import lookup
from wardlake.sources.extracts import read_charges
from wardlake.storage.lake import Lake, Source
from wardlake.storage.scratch import materialize

MODEL_TABLE = "models.expected_payment"
# Grouping sets for which a paid ratio is fitted, from the most specific to the global fallback.
GROUPINGS = (("payorid", "amounttype"), ("payorid",), ("amounttype",), ())
MIN_EXAMPLES = 3

_FEATURE_COLUMNS = GROUPINGS[0]


def expected_payment_model(
    spark: SparkSession,
    source: Source,
    lake: Lake | None = None,
    *,
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Train on charges settled before ``cutoff`` and predict payments for service dates on or after it.

    A settled charge that paid far less than expected is a likely underpayment. Writes the model, its
    predictions, and its error on the settled holdout charges alongside that of a flat-ratio baseline.
    """
    lake = lake or Lake.scratch(spark)
    typed_charges = read_charges(
        spark,
        source,
        *_FEATURE_COLUMNS,
        "servicedate",
        "paiddate",
        "amount",
        "paidamount",
    )
    payment = when(col("paiddate").isNotNull(), col("paidamount"))
    double_columns = {
        "amount": col("amount").cast("double"),
        "actual_payment": payment.cast("double"),
    }
    charges = materialize(
        typed_charges.filter(col("amount") > 0)
        .withColumns(double_columns)
        .drop("paidamount")
    )
    is_before_cutoff = col("servicedate") < day(cutoff)

    training_df = charges.filter(
        is_before_cutoff
        & (col("paiddate") < day(cutoff))
        & col("actual_payment").isNotNull()
    )
    paid_ratios = lake.table(MODEL_TABLE).replace(fit_paid_ratios(training_df))
    columns = [
        "hospital",
        "transactionid",
        "amount",
        "actual_payment",
        "expected_payment",
    ]
    scores = lake.table(f"{MODEL_TABLE}_scores").replace(
        predict(charges.filter(~is_before_cutoff), paid_ratios).select(*columns)
    )

    baseline_ratio = (
        _filter_by_grouping(paid_ratios, ()).select("overall_share").scalar()
    )
    holdout_df = scores.filter(col("actual_payment").isNotNull()).withColumn(
        "flat", col("amount") * baseline_ratio
    )
    metrics = holdout_df.agg(
        count("*").alias("held_out_rows"),
        expr("avg(abs(expected_payment - actual_payment))").alias(
            "mean_absolute_error"
        ),
        expr("avg(abs(flat - actual_payment))").alias("flat_share_error"),
    )
    lake.table(f"{MODEL_TABLE}_quality").replace(metrics)
    return scores


def fit_paid_ratios(settled_charges: DataFrame) -> DataFrame:
    """Compute the paid ratios for each group. ``grouping`` lists the columns of the group's grouping set."""
    grouping_label = concat_ws(
        ",", *[when(grouping(name) == 0, name) for name in _FEATURE_COLUMNS]
    )
    return settled_charges.groupingSets(
        [list(group_columns) for group_columns in GROUPINGS], *_FEATURE_COLUMNS
    ).agg(
        grouping_label.alias("grouping"),
        count("*").alias("examples"),
        percentile_approx(col("actual_payment") / col("amount"), 0.5, 1_000).alias(
            "median_share"
        ),
        safe_divide(F.sum("actual_payment"), F.sum("amount")).alias("overall_share"),
    )


def predict(charges: DataFrame, paid_ratios: DataFrame) -> DataFrame:
    """Add an ``expected_payment`` column, defaulting to the full amount if no group has enough examples."""
    joined, candidate_ratios = charges, []
    for index, group_columns in enumerate(GROUPINGS):
        group_ratios = _filter_by_grouping(paid_ratios, group_columns).filter(
            col("examples") >= MIN_EXAMPLES
        )
        group_ratios = group_ratios.select(
            *group_columns, col("median_share").alias(f"share_{index}")
        )
        if group_columns:
            joined = lookup(joined, group_ratios, group_columns)
        candidate_ratios.append(
            col(f"share_{index}") if group_columns else group_ratios.scalar()
        )
    expected_payment = col("amount") * greatest(
        coalesce(*candidate_ratios, lit(1.0)), lit(0.0)
    )
    return joined.select(*charges.columns, expected_payment.alias("expected_payment"))


def _filter_by_grouping(
    paid_ratios: DataFrame, group_columns: tuple[str, ...]
) -> DataFrame:
    return paid_ratios.filter(col("grouping") == ",".join(group_columns))
