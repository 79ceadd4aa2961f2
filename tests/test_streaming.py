"""Streaming output is the same regardless of micro-batch boundaries, failures and restarts."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import Q1, Q2, Q3, Q4, charge, encounter
from tests.stopping import stopped_before_publishing
from wardlake.jobs import JOBS
from wardlake.sources.landing import get_load_folder
from wardlake.streaming import balances, ingest, matching, monitor
from wardlake.streaming.runner import Batch

# Each stream's input tables, and the last table it commits in a micro-batch.
STREAMS = {
    "stream_claims_ingest": (["claim_lines"], "bronze.claims_feed"),
    "stream_encounters_history": (["emr_encounters"], "silver.encounters"),
    "stream_transactions_dedup": (["emr_transactions"], "bronze.transaction_versions"),
    "stream_patient_balances": (["emr_transactions"], balances.BALANCES_TABLE),
    "stream_encounter_charge_join": (
        ["emr_encounters", "emr_transactions"],
        matching.PAIRS_TABLE,
    ),
    "stream_weekly_feed_monitor": (["emr_transactions"], monitor.COUNTS_TABLE),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_mid_batch_failure(spark, tables, inputs, lake, name):
    input_tables, last_table = STREAMS[name]
    JOBS[name](spark, inputs.deliver(tables, input_tables, [Q1]), lake)
    with stopped_before_publishing(last_table):
        JOBS[name](spark, inputs.deliver(tables, input_tables, [Q2, Q3]), lake)
    assert_matches_sql(
        JOBS[name](spark, inputs.deliver(tables, input_tables, [Q4]), lake),
        name,
        tables,
    )


def test_redelivered_load_inserts_no_duplicates(spark, inputs, lake):
    rows = [encounter("E1"), encounter(None)]
    ingest.stream_encounters_history(spark, inputs.add("emr_encounters", rows), lake)
    assert (
        ingest.stream_encounters_history(
            spark, inputs.add("emr_encounters", rows), lake
        ).count()
        == 2
    )


def test_ingests_new_files_with_schema_evolution(spark, inputs, lake):
    for load_ts, content in {
        Q1: "Claim ID\nC1\n",
        Q2: "Portal Ref,Claim ID\n7,C2\n",
    }.items():
        inputs.add_file(
            f"{get_load_folder('.', 'claim_lines', str(load_ts))}/hospital2.csv",
            content,
        )
        ingest.stream_claims_ingest(spark, inputs.path, lake)
    records = lake.read("bronze.claims_feed").select(
        "Claim_ID", "Portal_Ref", "datasource"
    )
    assert_same_rows(records, [("C1", None, "hosb"), ("C2", "7", "hosb")])


def test_reassigned_charge_moves_to_new_patient_despite_out_of_order_update(
    spark, inputs, lake
):
    for row in (
        charge("T1"),
        charge("T1", Q3, patientid="P2", paidamount="30"),
        charge("T1", Q2, amount="1"),
    ):
        result = balances.stream_patient_balances(
            spark, inputs.add("emr_transactions", [row]), lake
        )
    assert_same_rows(result, [("hosa", "P2", 1, 100.0, 30.0, 70.0)])
    assert lake.read(balances.STATES_TABLE).count() == 1


def test_late_rows_are_written_to_side_table(spark, inputs, lake):
    rows = [
        charge("sets the watermark", modifieddate="2024-03-31"),
        charge("dated in the future", modifieddate="2030-01-01"),
        charge("just in time", Q2, modifieddate="2024-03-01"),
        charge("late", Q2, modifieddate="2024-02-29"),
    ]
    monitor.stream_weekly_feed_monitor(
        spark, inputs.add("emr_transactions", rows), lake
    )
    assert_same_rows(
        lake.read(monitor.LATE_TABLE).select("transactionid", "watermark"),
        [("late", date(2024, 3, 1))],
    )


def test_watermark_handles_minimum_date(spark, inputs):
    inputs.add(
        "emr_transactions", [charge("T1", modifieddate="0001-01-01"), charge("T2", Q2)]
    )
    counts = monitor.stream_weekly_feed_monitor(spark, inputs.path)
    assert_same_rows(counts.select("on_time_rows", "late_rows"), [(1, 0), (1, 0)])


def test_late_arriving_hospital_data_is_merged_into_its_load(spark, inputs, lake):
    ingest.stream_encounters_history(
        spark,
        inputs.add("emr_encounters", [encounter("E1"), encounter("E2", Q2)]),
        lake,
    )
    inputs.add("emr_encounters", [encounter("E1", hospital="hosb")])
    assert_matches_sql(
        ingest.stream_encounters_history(spark, inputs.path, lake),
        "silver_encounters",
        inputs.path,
    )


def test_batch_prunes_unaffected_month_partitions(spark, lake):
    dates_df = spark.range(12).selectExpr("id", "make_date(2024, id + 1, 1) AS day")
    Batch(dates_df, 0, lake).append("silver.days", dates_df, col("day"))
    prior_df = Batch(dates_df.filter("id = 4"), 1, lake).earlier(
        "silver.days", ["id"], like=dates_df, days=[col("day")]
    )
    assert_same_rows(prior_df, [(4, date(2024, 5, 1))])
    assert [file.split("/")[-2][-6:] for file in prior_df.inputFiles()] == ["202405"]
