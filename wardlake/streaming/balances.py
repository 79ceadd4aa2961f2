"""Patient balances maintained incrementally from the transaction feed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardlake.functions.money import exact_sum
from wardlake.functions.parsing import parse_amount
from wardlake.operators.loads import month_label
from wardlake.operators.ranking import max_row_per_group
from wardlake.operators.shaping import empty_dataframe, union_all
from wardlake.plans.loading import split_partitions_by_keys
from wardlake.sources.inputs import stream_input
from wardlake.sources.schemas import TRANSACTIONS
from wardlake.storage.lake import Lake, Table
from wardlake.storage.scratch import materialize
from wardlake.streaming.runner import Batch, run_available_now

STATES_TABLE = "silver.charge_states"
BALANCES_TABLE = "gold.patient_balances"

_CHARGE_KEY = ["transactionid", "hospital"]
_PATIENT_KEY = ["hospital", "patientid"]
_PRECEDENCE_COLUMNS = ["load_ts", *TRANSACTIONS.values_through("paidamount")]
_BALANCE_TYPE = "decimal(28,2)"


def stream_patient_balances(
    spark: SparkSession, input_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Incrementally update patient balances as corrections and payments supersede earlier charge rows.

    Each batch applies the delta between the new and previous state of its charges, so a charge reassigned to
    another patient is subtracted from the original patient. Only the latest state of each charge is stored, and
    only the partitions of either table that contain an affected charge or patient are rewritten.
    """
    lake = lake or Lake.scratch(spark)
    stream_df = stream_input(spark, input_dir, "emr_transactions").filter(
        col("transactionid").isNotNull()
    )
    run_available_now(
        stream_df.select(*_CHARGE_KEY, *_PRECEDENCE_COLUMNS),
        lake,
        "patient_balances",
        _update_balances,
    )
    charged, paid = col("charged"), col("paid")
    amounts = {"charged": charged, "paid": paid, "balance": charged - paid}
    return lake.read(BALANCES_TABLE).withColumns(
        {name: value.cast("double") for name, value in amounts.items()}
    )


def _update_balances(batch: Batch) -> None:
    """Update the patient balances and upsert the charge states for one micro-batch.

    Balances are published first, so a retry after a failure between the two writes still sees the previous states.
    """
    balances_table = batch.lake.table(BALANCES_TABLE)
    states_table = batch.lake.table(STATES_TABLE)
    if states_table.notes.get("batch") == batch.number:
        return

    incoming_df = materialize(
        max_row_per_group(batch.rows, _CHARGE_KEY, _PRECEDENCE_COLUMNS)
    )
    partitions, previous_df, unchanged_df = _split(
        states_table, incoming_df, _CHARGE_KEY
    )
    latest_df = (
        materialize(
            max_row_per_group(
                previous_df.unionByName(incoming_df), _CHARGE_KEY, _PRECEDENCE_COLUMNS
            )
        )
        if partitions
        else incoming_df
    )
    if balances_table.notes.get("batch") != batch.number:
        _apply_balance_deltas(
            balances_table,
            union_all(
                [_to_balance_deltas(latest_df, 1), _to_balance_deltas(previous_df, -1)]
            ),
            batch.number,
        )
    states_table.publish(
        states_table.stage_changes(
            latest_df.unionByName(unchanged_df), month_label("load_ts"), partitions
        ),
        batch=batch.number,
    )


def _apply_balance_deltas(
    balances_table: Table, deltas_df: DataFrame, batch_id: int
) -> None:
    """Add the deltas to the stored balances.

    Updated balances are written to their own partition, since they are the most likely to change again.
    """
    net_deltas_df = materialize(
        _sum_by_patient(deltas_df).filter(
            "charge_lines != 0 OR charged != 0 OR paid != 0"
        )
    )
    partitions, matched_df, unchanged_df = _split(
        balances_table, net_deltas_df, _PATIENT_KEY
    )
    updated_df = _sum_by_patient(matched_df.unionByName(net_deltas_df)).filter(
        col("charge_lines") > 0
    )
    staged = [
        balances_table.stage_changes(updated_df, lit("moved"), partitions),
        balances_table.stage_changes(unchanged_df, lit("quiet")),
    ]
    balances_table.publish(
        replace(staged[0], parts=staged[0].parts | staged[1].parts), batch=batch_id
    )


def _split(
    table: Table, incoming_df: DataFrame, keys: list[str]
) -> tuple[list[str], DataFrame, DataFrame]:
    if table.exists:
        return split_partitions_by_keys(table, incoming_df, keys)
    empty_df = empty_dataframe(incoming_df.sparkSession, incoming_df.schema)
    return [], empty_df, empty_df


def _sum_by_patient(df: DataFrame) -> DataFrame:
    sum_exprs = [
        exact_sum(name).cast(_BALANCE_TYPE).alias(name) for name in ("charged", "paid")
    ]
    return df.groupBy(*_PATIENT_KEY).agg(
        F.sum("charge_lines").alias("charge_lines"), *sum_exprs
    )


def _to_balance_deltas(charges_df: DataFrame, sign: int) -> DataFrame:
    return charges_df.filter(col("patientid").isNotNull()).select(
        "hospital",
        "patientid",
        lit(sign).alias("charge_lines"),
        (sign * parse_amount("amount")).alias("charged"),
        (sign * parse_amount("paidamount")).alias("paid"),
    )
