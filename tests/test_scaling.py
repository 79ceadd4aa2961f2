"""Test that jobs scale to large tables: scans are pruned, shuffles are minimized and hot keys are split across tasks."""

import re
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import patch

import pytest
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    expr,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import (
    LOADS,
    Q1,
    Q2,
    charge,
    encounter,
    make_file_line_rows,
    in_second_layout,
    patient,
)
from wardlake.analytics.identity import patient_match_candidates
from wardlake.analytics.receivables import receivables_aging
from wardlake.functions.logic import map_lookup
from wardlake.functions.parsing import moment
from wardlake.models.readmissions import build_admission_features
from wardlake.operators import joins
from wardlake.operators.baskets import generate_item_pairs
from wardlake.operators.history import trace_changes
from wardlake.operators.joins import lookup
from wardlake.operators.loads import in_loads
from wardlake.operators.running import with_running_total
from wardlake.operators.shaping import empty_dataframe
from wardlake.plans.bronze import copy_new_sets
from wardlake.plans.loading import split_partitions_by_keys
from wardlake.plans.refresh import apply_changes
from wardlake.plans.silver import silver_last_delivered, silver_transactions
from wardlake.plans.star import read_gold, read_silver
from wardlake.plans.variants import transactions_upsert_newest
from wardlake.quality.deliveries import merge_source_conflicts
from wardlake.quality.histories import report_encounter_patient_counts
from wardlake.sources.claims import read_claims
from wardlake.sources.extracts import read_charges, read_entity
from wardlake.sources.schemas import INCREMENTAL_EXTRACTS, TRANSACTIONS
from wardlake.storage.lake import Table
from wardlake.storage.scratch import materialize

NUM_ROWS = 60_000


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Simulate large tables by disabling auto-broadcast and lowering partition size thresholds to a few kilobytes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.shuffle.partitions": "32",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which every third row has key 0."""
    load_ts = element_at(array(*map(moment, LOADS)), (col("id") % 4 + 1).cast("int"))
    columns = {
        "key": expr("if(id % 3 = 0, 0, id div 3)"),
        "value": xxhash64("id") % 10**9,
        "load_ts": load_ts,
    }
    return spark.range(NUM_ROWS, numPartitions=16).withColumns(columns)


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def largest_task_share(df):
    partition_ids = [
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def count_shuffled_rows(df, column):
    """Execute the DataFrame and count the rows written by shuffles whose schema includes the given column."""

    def count_shuffle_records(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return count_shuffle_records(plan.plan())
        shuffles_column = (
            plan.nodeName() == "Exchange" and column in plan.schema().json()
        )
        written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return written + sum(
            count_shuffle_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


def capture_last_write(job, *args):
    """Run a job and return the last DataFrame it writes to the lake, along with the job's result."""
    with patch.object(
        Table, "stage", autospec=True, side_effect=Table.stage
    ) as mock_stage:
        result = job(*args)
    return mock_stage.call_args.args[1], result


def test_lookup_splits_hot_key_when_joining_to_own_aggregate(skewed):
    assert (
        largest_task_share(lookup(skewed, skewed.groupBy("key").count(), ["key"])) < 0.2
    )


def test_lookup_detects_hot_key_with_thousands_of_partitions(skewed, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "2500",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    assert (
        largest_task_share(lookup(skewed, skewed.groupBy("key").count(), ["key"])) < 0.2
    )


def test_trace_changes_splits_hot_key(skewed):
    assert largest_task_share(trace_changes(materialize(skewed), "key")) < 0.2


def test_running_total_splits_hot_key(skewed):
    assert (
        largest_task_share(
            with_running_total(skewed, ["key"], ["id"], "value", "total")
        )
        < 0.2
    )


def test_admission_features_split_hot_patient_with_same_day_admissions(spark, inputs):
    for file_index in range(8):
        encounters = [
            encounter(f"E{file_index}-{n}", patientid=f"P{n if n % 3 else 0}")
            for n in range(1_000)
        ]
        inputs.add("emr_encounters", encounters)
    inputs.add("emr_patients_a", [patient("P0")])
    assert (
        largest_task_share(
            build_admission_features(spark, inputs.add("emr_patients_b", []))
        )
        < 0.2
    )


def test_item_pairs_for_large_baskets_are_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 30)
    items_df = spark.range(700).selectExpr(
        "if(id < 600, id % 3, id div 2) AS visit", "id AS item"
    )
    pairs_df = generate_item_pairs(items_df, ["visit"])
    assert pairs_df.distinct().count() == pairs_df.count() == 3 * 200 * 199 // 2 + 50
    assert largest_task_share(pairs_df) < 0.2


def test_match_candidates_for_common_name_are_distributed_across_tasks(
    spark, inputs, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 20)
    same_name_rows = [patient(f"P{n}") for n in range(200)]
    inputs.add("emr_patients_a", same_name_rows)
    pairs_df = patient_match_candidates(
        spark, inputs.add("emr_patients_b", list(map(in_second_layout, same_name_rows)))
    )
    assert pairs_df.distinct().count() == 200 * 200
    assert largest_task_share(pairs_df) < 0.2


def test_sort_distributes_tied_counts_across_tasks(spark, samples):
    assert (
        largest_task_share(
            report_encounter_patient_counts(spark, str(samples / "sf0.001"))
        )
        < 0.2
    )


def test_join_with_empty_dataframe_is_optimized_away(spark, skewed):
    assert "Join" not in get_query_plan(
        skewed.join(empty_dataframe(spark, "key long"), "key", "left_anti")
    )


def test_map_lookup_mapping_is_constant_folded(skewed):
    assert (
        "json"
        not in get_query_plan(
            skewed.select(map_lookup(col("key"), {"0": "hot"}).alias("name"))
        ).lower()
    )


def test_fact_table_needs_one_scan_and_one_shuffle_for_all_loads(spark, inputs):
    inputs.add("emr_transactions", [charge("T1", load_ts) for load_ts in LOADS])
    plan = get_query_plan(read_gold(spark, inputs.path, "fact_transactions"))
    assert plan.count("Exchange") == plan.count("FileScan") == 1


def test_history_compares_rows_once_and_pushes_down_null_id_filter(spark, inputs):
    plan = get_query_plan(
        read_silver(
            spark, inputs.add("emr_transactions", [charge("T1")]), "transactions"
        )
    )
    assert plan.count("aggregate(sort_array(") == 1
    assert re.search(r"PushedFilters: \[[^]]*IsNull\(transactionid", plan)


def test_report_prunes_trailing_columns_and_drops_stale_rows_before_shuffle(
    spark, inputs
):
    plan = get_query_plan(
        receivables_aging(spark, inputs.add("emr_transactions", [charge("T1")]))
    )
    assert "payorid" in plan and "procedurecode" not in plan
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_reports_use_materialized_latest_records_only_while_bronze_is_unchanged(
    spark, inputs, lake
):
    def ingest_and_read_charges():
        copy_new_sets(spark, inputs.path, lake, extract=TRANSACTIONS)
        charges_df = read_charges(spark, lake, "amount")
        return [
            row.amount for row in charges_df.collect()
        ], "Exchange" in get_query_plan(charges_df)

    inputs.add("emr_transactions", [charge("T1", amount="1"), charge("T1", amount="2")])
    assert ingest_and_read_charges() == ([2], True)
    silver_last_delivered(spark, lake, lake)
    assert ingest_and_read_charges() == ([2], False)
    inputs.add("emr_transactions", [charge("T1", Q2, amount="3")])
    assert ingest_and_read_charges() == ([3], True)


def test_claim_lines_are_parsed_once_regardless_of_filters(spark, inputs):
    claims_df = read_claims(
        spark,
        inputs.add("claim_lines", make_file_line_rows("hospital1", "Claim ID", "C1")),
    )
    assert get_query_plan(claims_df).count("regexp_extract_all") == 1


def test_load_filter_is_pushed_down_to_file_scan(spark, inputs):
    df = read_entity(
        spark, inputs.add("emr_transactions", [charge("T1")]), "transactions"
    )
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(load_ts",
        get_query_plan(df.filter(in_loads([str(Q2)]))),
    )


def test_unaffected_rows_are_split_off_when_keys_exceed_broadcast_limit(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 8_000)
    table = lake.table("silver.numbers")
    table.replace(spark.range(20_000))
    _, affected, unaffected = split_partitions_by_keys(
        table, spark.range(0, 20_000, 10), ["id"]
    )
    affected, unaffected = (
        [row.id for row in df.collect()] for df in (affected, unaffected)
    )
    assert sorted(affected + unaffected) == list(range(20_000))
    assert all(key % 10 for key in unaffected)
    assert len(affected) < 2_100


@pytest.mark.parametrize(
    "broadcast_bytes", [2_000, joins.BROADCAST_BYTES], ids=["filtered", "listed"]
)
def test_trace_changes_does_not_shuffle_single_row_keys(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    load_ts = when(col("amount") < 5_000, moment(LOADS[0])).otherwise(moment(Q2))
    source_df = (
        spark.range(5_500)
        .selectExpr("id % 5000 AS key", "id AS amount")
        .withColumn("load_ts", load_ts)
    )
    history_df = trace_changes(materialize(source_df), "key").select(
        "amount", "is_version", "closed_at"
    )
    assert 1_000 <= count_shuffled_rows(history_df, "amount") < 1_100
    assert sorted(history_df.collect()) == [
        (amount, True, Q2 if amount < 500 else None) for amount in range(5_500)
    ]


@pytest.mark.parametrize(
    "broadcast_bytes",
    [0, 320, joins.BROADCAST_BYTES],
    ids=["none", "overfull", "listed"],
)
def test_key_set_split_is_exact_despite_prefilter_false_positives(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(2_000).selectExpr("nullif(id % 1000, 0) AS key")
    matched_df, unmatched_df = joins.KeySet(
        df.filter("key IS NULL OR key < 500"), ["key"]
    ).split(df)
    assert_same_rows(matched_df, [(key,) for key in range(1, 500)] * 2)
    assert_same_rows(unmatched_df, [(key,) for key in (None, *range(500, 1_000))] * 2)


def test_late_arriving_file_shuffles_only_affected_keys(spark, inputs, lake):
    silver_transactions(
        spark,
        inputs.add("emr_transactions", [charge(f"T{n}") for n in range(500)]),
        lake,
    )
    inputs.add("emr_transactions", [charge("T1", amount="7")])
    staged_df, versions_df = capture_last_write(
        silver_transactions, spark, inputs.path, lake
    )
    assert count_shuffled_rows(staged_df, "amount") == 2
    assert_matches_sql(versions_df, "silver_transactions", inputs.path)


def test_upsert_shuffles_only_transactions_with_overlapping_keys(spark, inputs, lake):
    rows = [charge(f"T{n}") for n in range(300)] + [
        charge(f"T{n}", Q2, amount="7") for n in range(290, 600)
    ]
    staged_df, latest_df = capture_last_write(
        transactions_upsert_newest, spark, inputs.add("emr_transactions", rows), lake
    )
    assert count_shuffled_rows(staged_df, "amount") == 20
    assert_matches_sql(latest_df, "transactions_upsert_newest", inputs.path)


def test_apply_changes_does_not_shuffle_unaffected_fact_rows(spark):
    fact_df = spark.range(1_000).selectExpr(
        "string(id) AS transactionid", "id AS amount"
    )
    fact_df = materialize(fact_df.withColumn("refreshed_at", moment(Q1)))
    changes_df = spark.createDataFrame(
        [("0", 0, -1), ("0", 7, 1)], "transactionid string, amount long, copies long"
    )
    updated_df = apply_changes(fact_df, changes_df, str(Q2))
    assert count_shuffled_rows(updated_df, "amount") < 10
    assert_same_rows(
        updated_df, [("0", 7, Q2), *((str(n), n, Q1) for n in range(1, 1_000))]
    )


def test_conflict_detection_avoids_full_shuffle_with_saturated_prefilter(
    spark, inputs, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 80)
    for extract in INCREMENTAL_EXTRACTS:
        inputs.add(extract.table, [])
    rows = [charge(f"T{n}") for n in range(2_000)] + [
        charge(f"T{n}", amount="7") for n in range(80)
    ]
    conflicts_df = merge_source_conflicts(spark, inputs.add("emr_transactions", rows))
    assert count_shuffled_rows(conflicts_df, "paidamount") < 500
    assert_same_rows(
        conflicts_df,
        [("transactions", "hosa", Q1, f"T{n}", 2, 2, "amount") for n in range(80)],
    )
