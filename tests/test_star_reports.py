"""Test star schema reports and data quality checks against hand-calculated results."""

from datetime import date

from tests.comparing import assert_same_rows
from tests.rows import (
    Q1,
    Q2,
    charge,
    make_file_line_rows,
    make_icd_crawl,
    patient,
    make_provider_row,
    make_api_response,
)
from wardlake.analytics import revenue
from wardlake.quality import dimensions, histories

CPT_HEADER = "Procedure Code Category,CPT Codes,Procedure Code Descriptions,Code Status"


def make_department_rows(*names):
    return [
        {"deptid": "D1", "name": name, "hospital": "hosa", "load_ts": Q1}
        for name in names
    ]


def test_rollup_counts_distinct_patients_per_level_and_separates_null_groups_from_subtotals(
    spark, inputs
):
    inputs.add("emr_departments", make_department_rows("Surgery", "Anaesthesia"))
    rows = [
        charge("T1", paidamount="40.10"),
        charge("T2", servicedate="2024-02-29", amount="-30"),
        charge("T3", hospital="hosb", deptid=None, servicedate="TBD", amount="n/a"),
    ]
    assert_same_rows(
        revenue.revenue_rollup(spark, inputs.add("emr_transactions", rows)),
        [
            (
                3,
                "hos-a",
                "D1-hos-a",
                date(2024, 1, 1),
                "Anaesthesia",
                1,
                1,
                100.0,
                40.1,
            ),
            (3, "hos-a", "D1-hos-a", date(2024, 2, 1), "Anaesthesia", 1, 1, -30.0, 0.0),
            (3, "hos-b", None, None, None, 1, 1, 0.0, 0.0),
            (2, "hos-a", "D1-hos-a", None, "Anaesthesia", 2, 1, 70.0, 40.1),
            (2, "hos-b", None, None, None, 1, 1, 0.0, 0.0),
            (1, "hos-a", None, None, None, 2, 1, 70.0, 40.1),
            (1, "hos-b", None, None, None, 1, 1, 0.0, 0.0),
            (0, None, None, None, None, 3, 2, 70.0, 40.1),
        ],
    )


def test_top_providers_ranks_five_per_year_and_breaks_ties_by_key(spark, inputs):
    inputs.add(
        "emr_providers",
        [make_provider_row("H1-PR6"), make_provider_row("H1-PR6", lastname="Other")],
    )
    payments = enumerate(["10", "20", "10", "30", "40", "50"], start=1)
    rows = [
        charge(f"T{index}", providerid=f"PR{index}", paidamount=paid)
        for index, paid in payments
    ]
    rows += [
        charge("T7", servicedate="2023-12-31"),
        charge("T8", deptid=None, paidamount="900"),
    ]
    ranked_df = revenue.top_providers_by_department(
        spark, inputs.add("emr_transactions", rows)
    )
    assert_same_rows(
        ranked_df.drop("fk_deptid", "encounters"),
        [
            (2023, 1, "H1-PR1", None, 0.0),
            (2024, 1, "H1-PR6", "Other", 50.0),
            (2024, 2, "H1-PR5", None, 40.0),
            (2024, 3, "H1-PR4", None, 30.0),
            (2024, 4, "H1-PR2", None, 20.0),
            (2024, 5, "H1-PR1", None, 10.0),
        ],
    )


def test_patient_mix_rolls_leap_day_birthday_to_march_and_treats_placeholder_dob_as_unknown(
    spark, inputs
):
    patients = [
        patient("P1", dob="2004-02-29", gender=" female"),
        patient("P2", dob="1900-01-01", gender="x"),
    ]
    inputs.add(
        "emr_patients_a", [*patients, patient("P3", dob="1959-01-10", gender="M")]
    )
    inputs.add("emr_patients_b", [])
    rows = [
        charge("T1", servicedate="2022-02-28", visittype="Inpatient "),
        charge("T2", servicedate="2022-03-01", visittype="INPATIENT"),
        charge("T3", patientid="P2"),
        charge("T4", patientid="unknown", encounterid="E2"),
        charge("T5", patientid="P3"),
        charge("T6", patientid="P3", servicedate="2024-01-09"),
    ]
    assert_same_rows(
        revenue.patient_mix(spark, inputs.add("emr_transactions", rows)).drop(
            "datasource"
        ),
        [
            ("0-17", "F", "inpatient", 1, 1, 100.0),
            ("18-44", "F", "inpatient", 1, 1, 100.0),
            ("45-64", "M", None, 1, 1, 100.0),
            ("65+", "M", None, 1, 1, 100.0),
            ("unknown", "U", None, 2, 2, 200.0),
        ],
    )


def test_price_comparison_normalizes_code_formats_and_excludes_adjustments(
    spark, inputs
):
    inputs.add(
        "cpt_lines",
        make_file_line_rows("codes.csv", CPT_HEADER, "A,00100,Numbing,Active"),
    )
    rows = [
        charge("T1"),
        charge("T2", amount="300"),
        charge("T3", amount="-50"),
        charge("T4", hospital="hosb", procedurecode="100", amount="50"),
        charge("T5", hospital="hosb", procedurecode="123456"),
    ]
    assert_same_rows(
        revenue.procedure_price_comparison(spark, inputs.add("emr_transactions", rows)),
        [
            ("00100", "Numbing", 2, 1, 200.0, 50.0, 0.25),
            ("123456", None, 0, 1, None, 100.0, None),
        ],
    )


def test_reports_missing_orphaned_and_ambiguous_foreign_keys(spark, inputs):
    inputs.add("emr_patients_a", [patient("P1")])
    inputs.add("emr_patients_b", [])
    inputs.add("emr_providers", [make_provider_row("H1-PR1")])
    inputs.add("emr_departments", make_department_rows("Surgery", "Anaesthesia"))
    inputs.add(
        "cpt_lines",
        make_file_line_rows("codes.csv", CPT_HEADER, "A,00100,Numbing,Active"),
    )
    inputs.add("icd_responses", make_icd_crawl({"A00": "Cholera"}))
    rows = [charge("T1", icdcode="A00"), charge("T2", procedurecode="100")]
    assert_same_rows(
        dimensions.star_orphan_keys(spark, inputs.add("emr_transactions", rows)),
        [
            ("fk_deptid", "D1-hos-a", "ambiguous", 2, 2),
            ("procedurecode", "100", "orphan", 0, 1),
            ("icdcode", None, "missing", 0, 1),
        ],
    )


def test_registry_check_assigns_first_matching_status_to_each_provider(spark, inputs):
    entry = {
        "number": "7",
        "enumeration_type": "NPI-1",
        "basic": {"first_name": "BO", "last_name": "SAMPLE"},
    }
    inputs.add(
        "npi_search_responses",
        [
            make_api_response(
                {"results": [entry]}, search_state="CA", search_city="Anytown"
            )
        ],
    )
    inputs.add(
        "npi_detail_responses", [make_api_response({"results": [entry]}, npi="7")]
    )
    rows = [
        make_provider_row("H1-1", npi="007", firstname=" bo "),
        make_provider_row("H2-2", npi="7", lastname="Other", hospital="hosb"),
        make_provider_row("H1-3", npi="8"),
        make_provider_row("H1-4", npi="n/a"),
    ]
    assert_same_rows(
        dimensions.provider_registry_check(
            spark, inputs.add("emr_providers", rows)
        ).drop("datasource"),
        [
            ("H1-1", 7, "verified", 2),
            ("H2-2", 7, "name_differs", 2),
            ("H1-3", 8, "not_in_registry", 1),
            ("H1-4", None, "no_npi", 0),
        ],
    )


def test_reconciliation_assigns_one_outcome_per_source_row(spark, inputs):
    first_load = [
        charge("resent"),
        charge("corrected", amount="20"),
        charge("bad", patientid=None, amount="3"),
    ]
    second_load = [
        charge("resent", Q2),
        charge("corrected", Q2, amount="25", paidamount="5"),
    ]
    assert_same_rows(
        histories.layer_reconciliation(
            spark, inputs.add("emr_transactions", first_load + second_load)
        ).drop("datasource"),
        [
            (Q1, "published", 1, 100.0, 0.0),
            (Q1, "closed", 1, 20.0, 0.0),
            (Q1, "quarantined", 1, 3.0, 0.0),
            (Q2, "not_inserted", 1, 100.0, 0.0),
            (Q2, "published", 1, 25.0, 5.0),
        ],
    )


def test_history_audit_detects_duplicates_missed_null_updates_and_stale_versions(
    spark, inputs
):
    first_load = [
        charge(key) for key in ("sound", "double", "double", "emptied", "outdated")
    ]
    second_load = [
        charge("sound", Q2, amount="5", modifieddate="2024-05-01"),
        charge("emptied", Q2, payorid=None),
        charge("outdated", Q2, amount="5", modifieddate="2024-01-09"),
    ]
    assert_same_rows(
        histories.silver_history_audit(
            spark, inputs.add("emr_transactions", first_load + second_load)
        ),
        [
            ("double-hos-a", 2, False, False),
            ("emptied-hos-a", 1, True, False),
            ("outdated-hos-a", 1, False, True),
        ],
    )
