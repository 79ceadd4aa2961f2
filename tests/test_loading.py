"""Tests that incremental loads ingest each row exactly once, despite late-arriving data and reruns."""

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import (
    Q1,
    Q2,
    Q3,
    Q4,
    InputFolder,
    charge,
    encounter,
    make_file_line_rows,
    make_icd_crawl,
    make_icd_leaf,
    in_second_layout,
    patient,
    make_api_response,
)
from tests.stopping import stopped_before_publishing
from wardlake.jobs import JOBS
from wardlake.operators import joins
from wardlake.plans import audit, gold, recovery, refresh, silver, variants
from wardlake.plans.claims import silver_claims
from wardlake.sources.registries import ICD_ROOT_URL
from wardlake.sources.schemas import EXTRACTS, INCREMENTAL_EXTRACTS

PATIENTS = ["emr_patients_a", "emr_patients_b"]
MERGES = {
    "silver_patients": PATIENTS,
    "silver_transactions": ["emr_transactions"],
    "silver_claims": ["claim_lines"],
    "silver_icd_codes": ["icd_responses"],
    "silver_npi_extract": ["npi_search_responses", "npi_detail_responses"],
    "patients_history_null_safe": PATIENTS,
    "icd_codes_versioned": ["icd_responses"],
}


@pytest.mark.parametrize("name", MERGES)
def test_incremental_merge_matches_full_rebuild(spark, tables, inputs, lake, name):
    for loads in ([Q1, Q2], [Q3, Q4]):
        result_df = JOBS[name](spark, inputs.deliver(tables, MERGES[name], loads), lake)
    assert_matches_sql(result_df, name, tables)


def test_merge_gives_same_result_above_broadcast_threshold(
    spark, tables, inputs, lake, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    for loads in ([Q1], [Q2, Q3, Q4]):
        result_df = silver.silver_encounters(
            spark, inputs.deliver(tables, ["emr_encounters"], loads), lake
        )
    assert_matches_sql(result_df, "silver_encounters", tables)


def test_interrupted_merge_is_not_visible_and_applies_once_on_retry(
    spark, inputs, lake
):
    def run_merge():
        return silver.silver_transactions(spark, inputs.path, lake).select(
            "transactionid", "amount", "is_current"
        )

    inputs.add("emr_transactions", [charge("T1")])
    run_merge()
    inputs.add("emr_transactions", [charge("T1", Q2, amount="5"), charge(None, Q2)])
    with stopped_before_publishing("silver.transactions"):
        run_merge()
    assert_same_rows(
        lake.read("silver.transactions").select("amount", "is_current"), [(100.0, True)]
    )

    run_merge()
    assert_same_rows(
        run_merge(),
        [("T1-hos-a", 100.0, False), ("T1-hos-a", 5.0, True), (None, 100.0, True)],
    )
    assert lake.table("silver.transactions").version == 2


@pytest.mark.parametrize(
    "job", [silver.silver_transactions, variants.transactions_upsert_newest]
)
def test_late_hospital_extra_file_and_out_of_order_load_match_full_rebuild(
    spark, inputs, lake, job
):
    on_time = [
        charge("T1", Q2),
        charge("T1", Q3, amount="3"),
        charge("T2", Q2),
        charge(None, Q2),
        charge(None, Q3),
    ]
    job(spark, inputs.add("emr_transactions", on_time), lake)
    late = [
        charge("T1", Q2, hospital="hosb"),
        charge("T1", Q2, amount="3"),
        charge(None, Q2),
        charge("T2", amount="1"),
    ]
    inputs.add("emr_transactions", [*late, charge("T3", Q4)])
    assert_matches_sql(job(spark, inputs.path, lake), job.__name__, inputs.path)


def test_late_rows_are_rejected_when_previous_input_is_missing(
    spark, inputs, lake, tmp_path
):
    silver.silver_encounters(
        spark, inputs.add("emr_encounters", [encounter("E1", Q2)]), lake
    )
    with pytest.raises(ValueError, match="cannot take"):
        silver.silver_encounters(
            spark,
            InputFolder(tmp_path / "other").add("emr_encounters", [encounter("E1")]),
            lake,
        )


@pytest.mark.parametrize("job", [silver.silver_icd_codes, variants.icd_codes_versioned])
def test_same_day_icd_recrawl_and_late_response_match_full_rebuild(
    spark, inputs, lake, job
):
    job(
        spark,
        inputs.add(
            "icd_responses",
            [*make_icd_crawl({"A": "old"}), *make_icd_crawl({"A": "new"}, Q2)],
        ),
        lake,
    )
    inputs.add(
        "icd_responses",
        [
            make_icd_leaf("A", "new"),
            *make_icd_crawl({"B": "added"}, Q2.replace(minute=45)),
        ],
    )
    assert_matches_sql(job(spark, inputs.path, lake), job.__name__, inputs.path)


def test_same_day_npi_recrawl_is_merged(spark, inputs, lake):
    for npi, load_ts in (("1", Q1), ("2", Q1.replace(minute=45))):
        body = {"results": [{"number": npi}]}
        inputs.add(
            "npi_search_responses",
            [make_api_response(body, load_ts, search_state="CA", search_city="X")],
        )
        inputs.add("npi_detail_responses", [make_api_response(body, load_ts, npi=npi)])
        npi_df = silver.silver_npi_extract(spark, inputs.path, lake)
    assert_same_rows(
        npi_df.select("npi_id", "is_current_flag"), [("1", True), ("2", True)]
    )


def test_late_claim_file_is_merged_once_and_keeps_adjudicated_status_current(
    spark, inputs, lake
):
    header = "Claim ID,Claim Status,Status Date,Claim Amount"
    inputs.add(
        "claim_lines",
        make_file_line_rows(
            "hospital1 a",
            header,
            "C1,PAID,2024-02-01,9",
            "C2,Paid",
            ",Paid",
            load_ts=Q2,
        ),
    )
    silver_claims(spark, inputs.path, lake)
    late_records = ["C1,Pended,2024-03-01", "C1,Paid,2024-02-01,10", ",Paid"]
    inputs.add(
        "claim_lines",
        make_file_line_rows("hospital1 b", header, *late_records, load_ts=Q2),
    )
    columns = [
        "claimid",
        "version_no",
        "claimstatus",
        "claimamount",
        "is_current",
        "deliveries",
    ]
    assert_same_rows(
        silver_claims(spark, inputs.path, lake).select(columns),
        [
            ("C1-hos-a", 1, "pended", None, False, 1),
            ("C1-hos-a", 2, "paid", 10.0, True, 2),
            ("C2-hos-a", 1, "paid", None, True, 1),
            *[(None, 1, "paid", None, True, 1)] * 2,
        ],
    )


@pytest.mark.parametrize(
    "job, name",
    [
        (silver.silver_transactions, "silver.transactions"),
        (variants.transactions_upsert_newest, "silver.transactions_newest"),
        (refresh.gold_fact_incremental_refresh, "gold.fact_transactions"),
    ],
)
def test_single_key_update_rewrites_only_affected_partition(
    spark, inputs, lake, job, name
):
    rows = [
        charge(f"T{load_ts.month}", load_ts, servicedate=str(load_ts.date()))
        for load_ts in (Q1, Q2, Q3)
    ]
    job(spark, inputs.add("emr_transactions", rows), lake)
    snapshot = lake.table(name)
    job(
        spark,
        inputs.add("emr_transactions", [rows[1] | {"amount": "7", "load_ts": Q4}]),
        lake,
    )
    rewritten_partitions = dict(snapshot.parts.items() - lake.table(name).parts.items())
    assert len(snapshot.parts) == 3
    assert [
        row.transactionid[:2] for row in snapshot.read(rewritten_partitions).collect()
    ] == ["T6"]


def test_upsert_keeps_latest_record_when_older_load_arrives(spark, inputs, lake):
    inputs.add(
        "emr_transactions", [charge("T1", Q2, amount="2", modifieddate="2024-05-01")]
    )
    variants.transactions_upsert_newest(spark, inputs.path, lake)
    inputs.add(
        "emr_transactions",
        [charge("T1", Q1, amount="1"), charge("T1", Q3, amount="3"), charge(None, Q3)],
    )
    variants.transactions_upsert_newest(spark, inputs.path, lake)
    result_df = variants.transactions_upsert_newest(spark, inputs.path, lake)
    assert_same_rows(
        result_df.select("amount", "load_ts", "first_load_ts", "deliveries"),
        [(2.0, Q2, Q1, 3)],
    )
    assert lake.read("quarantine.transactions_without_id").count() == 1


def test_rolled_back_load_is_not_reingested(spark, inputs, lake):
    updates = {"providerid": "PR2"}
    rows = [
        encounter("E1"),
        encounter("E1", Q2, **updates),
        encounter(None, Q2),
        encounter("E1", Q3, **updates),
    ]
    before_df = silver.silver_encounters(
        spark, inputs.add("emr_encounters", rows), lake
    )
    recovery.encounters_load_rollback(spark, inputs.path, lake, load="2024-06-30T23:30")
    after_df = silver.silver_encounters(spark, inputs.path, lake)
    columns = ["providerid", "audit_insertdate", "audit_modifieddate"]
    assert_same_rows(after_df.select(columns), [("PR1", Q1, Q3), ("PR2", Q3, Q3)])
    assert before_df.count() == 3
    with pytest.raises(ValueError, match="holds no load"):
        recovery.encounters_load_rollback(spark, inputs.path, lake, load="2020-01-01")


def test_conflicting_icd_descriptions_are_audited(spark, inputs, lake):
    duplicate = make_api_response(
        {"code": "A", "title": {"@value": "other"}}, url="twin"
    )
    responses = [
        *make_icd_crawl({"A": "one"}),
        duplicate,
        make_api_response({"child": ["A", "twin"]}, url=ICD_ROOT_URL),
    ]
    silver.silver_icd_codes(spark, inputs.add("icd_responses", responses), lake)
    assert_same_rows(
        lake.read("audit.icd_conflicts").drop("load_ts"), [("A", "one", "other")]
    )


def test_patients_with_null_id_are_quarantined(spark, inputs, lake):
    inputs.add("emr_patients_a", [patient("P1"), patient(None)])
    inputs.add("emr_patients_b", [in_second_layout(patient("P1"))])
    history_df = variants.patients_history_null_safe(spark, inputs.path, lake)
    assert_same_rows(history_df.select("patient_key"), [("P1-hos-a",), ("P1-hos-b",)])
    assert_same_rows(
        lake.read("quarantine.patients_without_id").select("hospital"), [("hosa",)]
    )


def test_incremental_refresh_applies_silver_changes_to_fact_table(spark, inputs, lake):
    initial_rows = [
        charge("same"),
        charge("repriced"),
        charge("repriced"),
        charge("other payor"),
    ]
    gold.gold_fact_transactions(
        spark, inputs.add("emr_transactions", initial_rows), lake, run_time=str(Q1)
    )
    new_rows = [
        charge("repriced", Q2, amount="7"),
        charge("other payor", Q2, payorid="PAY2"),
        charge("new", Q3),
    ]
    inputs.add("emr_transactions", new_rows)
    with stopped_before_publishing("gold.fact_transactions"):
        refresh.gold_fact_incremental_refresh(
            spark, inputs.path, lake, run_time=str(Q3)
        )

    for _ in range(2):
        changes_df = refresh.gold_fact_incremental_refresh(
            spark, inputs.path, lake, run_time=str(Q3)
        )
        assert_same_rows(
            changes_df.select("src_transactionid", "amount", "copies"),
            [("repriced", 100.0, -2), ("repriced", 7.0, 1), ("new", 100.0, 1)],
        )
    assert_same_rows(
        lake.read("gold.fact_transactions").select("src_transactionid", "refreshed_at"),
        [("same", Q1), ("other payor", Q1), ("repriced", Q3), ("new", Q3)],
    )


def test_incremental_refresh_rejects_out_of_sync_fact_table(spark, inputs, lake):
    fact_df = gold.gold_fact_transactions(
        spark, inputs.add("emr_transactions", [charge("T1")]), lake
    )
    lake.table("gold.fact_transactions").replace(fact_df.union(fact_df))
    with pytest.raises(RuntimeError, match="refresh it in full"):
        refresh.gold_fact_incremental_refresh(
            spark, inputs.add("emr_transactions", [charge("T2", Q2)]), lake
        )
    assert lake.read("gold.fact_transactions").count() == 2


def test_load_log_is_append_only(spark, tables, inputs, lake):
    table_names = [extract.table for extract in EXTRACTS]
    audit.audit_load_log(spark, inputs.deliver(tables, table_names, [Q1, Q2]), lake)
    initial_partitions = lake.table("audit.load_logs").parts
    audit.audit_load_log(spark, inputs.deliver(tables, table_names, [Q3, Q4]), lake)
    assert_matches_sql(
        audit.audit_load_log(spark, inputs.path, lake), "audit_load_log", tables
    )
    assert initial_partitions.items() < lake.table("audit.load_logs").parts.items()


def test_load_log_ids_follow_load_order_for_late_entries(spark, inputs, lake):
    for extract in EXTRACTS:
        inputs.add(extract.table, [])
    audit.audit_load_log(
        spark, inputs.add("emr_transactions", [charge("T1"), charge("T2", Q2)]), lake
    )
    log_df = audit.audit_load_log(
        spark, inputs.add("emr_transactions", [charge("T1", hospital="hosb")]), lake
    )
    sorted_entries = (
        log_df.filter("id > 0")
        .orderBy("id")
        .select("data_source", "loaddate")
        .collect()
    )
    assert sorted_entries == [("hos-a", Q1), ("hos-b", Q1), ("hos-a", Q2)]


def test_watermark_copy_is_exactly_once_after_failure_before_log_commit(
    spark, inputs, lake
):
    for extract in INCREMENTAL_EXTRACTS:
        inputs.add(extract.table, [])
    audit.incremental_watermark_copy(
        spark,
        inputs.add("emr_transactions", [charge("first", modifieddate=None)]),
        lake,
    )
    modified_dates = {"due": "2024-04-01", "behind": "2024-03-31", "undated": "TBD"}
    source_rows = [
        charge(transaction_id, Q2, modifieddate=day)
        for transaction_id, day in modified_dates.items()
    ]
    inputs.add(
        "emr_transactions", [*source_rows, charge("first of b", Q2, hospital="hosb")]
    )
    with stopped_before_publishing("audit.copy_logs"):
        audit.incremental_watermark_copy(spark, inputs.path, lake)

    assert_same_rows(
        audit.incremental_watermark_copy(spark, inputs.path, lake).drop("tablename"),
        [
            ("hosa", Q1, None, 1, 1, 0, 0),
            ("hosa", Q2, Q1, 3, 1, 1, 1),
            ("hosb", Q2, None, 1, 1, 0, 0),
        ],
    )
    copied_df = lake.read("bronze.emr_transactions_changes").select("transactionid")
    assert_same_rows(copied_df, [("first",), ("due",), ("first of b",)])
