"""Tests for reports on source loads and their history, using hand-computed results. All personal data is synthetic."""

from datetime import date
from hashlib import sha256

from tests.comparing import assert_same_rows
from tests.rows import (
    Q1,
    Q2,
    Q3,
    Q4,
    charge,
    encounter,
    make_file_line_rows,
    in_second_layout,
    patient,
    make_provider_row,
    make_api_response,
)
from wardlake.analytics import billing, codes, temporal
from wardlake.plans import silver


def test_versions_are_ordered_by_modified_date_not_load_time(spark, inputs):
    rows = [
        encounter("E1", Q1, modifieddate="2024-01-01"),
        encounter("E1", Q1, modifieddate="2024-01-15"),
        encounter("E1", Q1, modifieddate="2024-03-01"),
        encounter("E1", Q1, modifieddate="2024-02-01", providerid="replaced"),
        encounter("E1", Q2, modifieddate="2024-02-01", providerid=None),
        encounter("E1", Q3, modifieddate="2024-02-30", providerid="undated"),
    ]
    versions_df = temporal.encounters_effective_history(
        spark, inputs.add("emr_encounters", rows)
    )
    assert_same_rows(
        versions_df.select("version_no", "valid_from", "valid_to", "providerid"),
        [
            (1, date(2024, 1, 1), date(2024, 2, 1), "PR1"),
            (2, date(2024, 2, 1), date(2024, 3, 1), None),
            (3, date(2024, 3, 1), None, "PR1"),
        ],
    )


def test_as_of_join_uses_full_patient_row_effective_on_service_date(spark, inputs):
    renamed_patient = patient("P1", Q2, lastname="Married", modifieddate="2024-02-01")
    inputs.add("emr_patients_a", [patient("P1", address="1 Old Road"), renamed_patient])
    inputs.add("emr_patients_b", [])
    service_dates = {
        "before": "2024-01-09",
        "first": "2024-01-31",
        "second": "2024-02-01",
        "undated": "TBD",
    }
    rows = [
        *(charge(key, servicedate=day) for key, day in service_dates.items()),
        charge("elsewhere", hospital="hosb"),
    ]
    charges_df = temporal.charges_with_patient_as_of(
        spark, inputs.add("emr_transactions", rows)
    )
    assert_same_rows(
        charges_df.select("transactionid", "patient_as_of", "lastname", "address"),
        [
            ("first", date(2024, 1, 10), "Example", "1 Old Road"),
            ("second", date(2024, 2, 1), "Married", None),
            *((key, None, None, None) for key in ("before", "undated", "elsewhere")),
        ],
    )


def test_change_feed_compares_with_previous_record_across_load_gaps(spark, inputs):
    inputs.add("emr_patients_a", [patient("P1", Q3, lastname="Namesake")])
    rows = [
        patient("P1", Q1),
        patient("P1", Q2),
        patient("P1", Q4, lastname="EXAMPLE", gender=None),
    ]
    assert_same_rows(
        temporal.patient_change_feed(
            spark, inputs.add("emr_patients_b", list(map(in_second_layout, rows)))
        ),
        [
            ("hosb", "P1", Q4, "lastname", Q2, "Example", "EXAMPLE"),
            ("hosb", "P1", Q4, "gender", Q2, "F", None),
        ],
    )


def test_provider_snapshots_are_diffed_as_sets_per_hospital(spark, inputs):
    before = [make_provider_row(key) for key in ("stays", "leaves", "shared")]
    after = [
        make_provider_row(key, Q3) for key in ("stays", "stays", "joins", "shared")
    ] + [make_provider_row("shared", Q3, deptid=None)]
    rows = [*before, *after, make_provider_row("first list", Q2, hospital="hosb")]
    assert_same_rows(
        temporal.providers_snapshot_diff(spark, inputs.add("emr_providers", rows)),
        [
            ("hosa", Q3, "joins", "added", 1, 0),
            ("hosa", Q3, "leaves", "removed", 0, 1),
            ("hosa", Q3, "shared", "changed", 1, 0),
        ],
    )


def test_silver_snapshot_tables_keep_latest_load_per_hospital(spark, inputs):
    provider_rows = [
        make_provider_row("gone"),
        make_provider_row("A", Q2, npi="01"),
        make_provider_row("A", Q2, npi="1"),
    ]
    provider_rows.append(
        make_provider_row("B", hospital="hosb", deptid=None, npi="1e3")
    )
    providers_df = silver.silver_providers(
        spark, inputs.add("emr_providers", provider_rows)
    )
    assert_same_rows(
        providers_df.select("providerid", "npi", "is_quarantined"),
        [("A", 1, False), ("B", None, True)],
    )

    departments = [
        ("gone", "hosa", Q1),
        ("D1", "hosa", Q2),
        ("D1", "hosa", Q2),
        ("D1", "hosb", Q1),
        (None, "hosb", Q1),
    ]
    rows = [
        {"deptid": key, "name": "Surgery", "hospital": hospital, "load_ts": load_ts}
        for key, hospital, load_ts in departments
    ]
    assert_same_rows(
        silver.silver_departments(spark, inputs.add("emr_departments", rows)).select(
            "dept_id", "is_quarantined"
        ),
        [("D1-hos-a", False), ("D1-hos-a", False), ("D1-hos-b", False), (None, True)],
    )


def test_cpt_quarantine_flags_null_code_or_description_but_not_whitespace(
    spark, inputs
):
    lines = make_file_line_rows(
        "codes.csv",
        "CPT Codes,Procedure Code Descriptions",
        "00100, ",
        "00200,",
        ",Nameless",
    )
    assert_same_rows(
        silver.silver_cpt_codes(spark, inputs.add("cpt_lines", lines)).select(
            "cpt_codes", "is_quarantined"
        ),
        [("00100", False), ("00200", True), (None, True)],
    )


def test_city_search_returns_first_20_npis_in_lexicographic_order_from_latest_crawl(
    spark, inputs
):
    def make_page(npis, load_ts=Q2, status=200, city="LOS ANGELES"):
        body = {"results": [{"number": str(npi)} for npi in npis]}
        return make_api_response(
            body, load_ts, status, search_state="ca", search_city=city
        )

    pages = [
        make_page(range(9, 31)),
        make_page([10]),
        make_page([1], Q1),
        make_page([1], status=503),
        make_page([1], city="Los Angeles "),
    ]
    assert_same_rows(
        codes.npi_city_search(spark, inputs.add("npi_search_responses", pages)),
        [("10", 1, 2), *((str(npi), npi - 9, 1) for npi in range(11, 30))],
    )


def test_billing_gaps_use_latest_record_and_null_patient_is_not_a_mismatch(
    spark, inputs
):
    inputs.add("emr_encounters", [encounter(key) for key in ("E1", "E2", "E3")])
    rows = [
        charge("T1", Q1, encounterid="E3"),
        charge("T1", Q2, patientid=None),
        charge("T2", encounterid="E2"),
        charge("T3", encounterid="E2", patientid="P2", amount="0.5"),
        charge("T4", hospital="hosb"),
        charge("T5", encounterid=None),
    ]
    assert_same_rows(
        billing.encounter_billing_gaps(spark, inputs.add("emr_transactions", rows)),
        [
            ("hosa", "E2", "patient_mismatch", date(2024, 1, 10), 2, 100.5),
            ("hosa", "E3", "unbilled", date(2024, 1, 10), 0, 0.0),
            ("hosb", "E1", "no_encounter", None, 1, 100.0),
        ],
    )


def test_audit_sample_keeps_30_lowest_hashes_per_stratum(spark, inputs):
    keys = [f"T{number}" for number in range(31)]
    sampled_keys = sorted(
        keys, key=lambda key: sha256(f"audit|hosa|{key}".encode()).hexdigest()
    )[:30]
    rows = [*map(charge, keys + keys), charge("alone", payorid=None)]
    sample_df = billing.billing_audit_sample(
        spark, inputs.add("emr_transactions", rows)
    )
    assert_same_rows(
        sample_df.select("transactionid", "stratum_size", "sample_weight"),
        [("alone", 1, 1.0), *((key, 31, 31 / 30) for key in sampled_keys)],
    )
