"""Test reports and gold tables on small inputs against hand-calculated results."""

from datetime import date, datetime, timedelta

from tests.comparing import assert_same_rows
from tests.rows import (
    Q1,
    Q2,
    Q3,
    charge,
    encounter,
    make_file_line_rows,
    make_icd_crawl,
    in_second_layout,
    patient,
    make_provider_row,
    make_api_response,
)
from wardlake.analytics import billing, care, claims, codes, receivables, revenue
from wardlake.plans import gold, marts
from wardlake.quality import histories

RUN_TIME = datetime(2025, 1, 1)


def test_credit_balances_apply_adjustments_and_do_not_net_null_patient_ids(
    spark, inputs
):
    paid = {"paiddate": "2024-12-01"}
    rows = [
        charge("T1", patientid="adjusted", paidamount="100", **paid),
        charge("T2", patientid="adjusted", amount="-20", servicedate="2024-12-21"),
        charge("T3", patientid="set off", paidamount="130", **paid),
        charge("T4", patientid="set off", amount="10"),
        charge("T5", patientid=None, paidamount="150", **paid),
        charge("T6", patientid=None),
        charge("T7", patientid="settled", paidamount="100", **paid),
        charge("T8", patientid="never paid", amount="-5"),
    ]
    assert_same_rows(
        receivables.credit_balances(spark, inputs.add("emr_transactions", rows)).drop(
            "hospital", "payorid"
        ),
        [
            ("adjusted", None, 0, 20.0, 20.0, 10),
            ("set off", None, 1, 30.0, 20.0, 30),
            (None, "T5", 1, 50.0, 50.0, 30),
            ("never paid", None, 0, 5.0, 0.0, 356),
        ],
    )


def test_credit_balances_exclude_activity_after_report_date(spark, inputs):
    rows = [
        charge("on the day", paidamount="130", paiddate="2024-06-30"),
        charge("charged later", servicedate="2024-07-01"),
        charge("paid later", patientid="P2", paidamount="130", paiddate="2024-07-01"),
    ]
    report_df = receivables.credit_balances(
        spark, inputs.add("emr_transactions", rows), report_date="2024-06-30"
    )
    assert_same_rows(
        report_df.select("patientid", "refundable", "days_held"), [("P1", 30.0, 0)]
    )


def test_aging_band_upper_bounds_are_inclusive(spark, inputs):
    amounts_by_age = {30: 1, 31: 2, 60: 4, 61: 8, 90: 16, 91: 32, 120: 64, 121: 128}
    dates = {
        amount: date(2024, 12, 31) - timedelta(age)
        for age, amount in amounts_by_age.items()
    }
    inputs.add(
        "emr_transactions",
        [
            charge(f"T{n}", amount=str(n), servicedate=str(day))
            for n, day in dates.items()
        ],
    )
    assert_same_rows(
        receivables.receivables_aging(spark, inputs.path).select(
            "age_band", "open_balance"
        ),
        [
            ("0-30", 1.0),
            ("31-60", 6.0),
            ("61-90", 24.0),
            ("91-120", 96.0),
            ("121+", 128.0),
        ],
    )


def test_days_in_receivables_uses_90_day_charge_window(spark, inputs):
    inputs.add(
        "emr_transactions",
        [
            charge(
                "T1", servicedate="2024-01-01", paidamount="40", paiddate="2024-03-31"
            )
        ],
    )
    daily_rows = (
        receivables.days_in_receivables(spark, inputs.path)
        .orderBy("calendar_date")
        .collect()
    )
    assert len(daily_rows) == 91
    assert [row[-3:] for row in daily_rows[-2:]] == [
        (100.0, 100.0, 90.0),
        (60.0, 0.0, None),
    ]


def test_payment_delays_exclude_unpaid_and_prepaid_charges(spark, inputs):
    paid_rows = [
        charge(f"T{day}", paidamount="60", paiddate=f"2024-01-{day:02}")
        for day in (9, *range(11, 21))
    ]
    report_df = receivables.payor_performance(
        spark, inputs.add("emr_transactions", [*paid_rows, charge("unpaid")])
    )
    assert_same_rows(report_df, [("PAY1", None, 12, 1200.0, 660.0, 0.55, 5, 9)])


def test_collection_curve_accumulates_payments_through_month_end(spark, inputs):
    payments = {"1": "2024-09-30", "2": "2024-11-30", "4": "2024-12-01", "8": None}
    rows = [
        charge(paid, servicedate="2024-10-31", paidamount=paid, paiddate=day)
        for paid, day in payments.items()
    ]
    curve_df = receivables.collection_curve(spark, inputs.add("emr_transactions", rows))
    assert_same_rows(
        curve_df.select("months_after", "collected"), [(0, 1.0), (1, 3.0), (2, 7.0)]
    )


def test_running_balance_orders_charges_before_same_day_payments(spark, inputs):
    inputs.add(
        "emr_transactions",
        [
            charge("T1", paidamount="130", paiddate="2024-01-10"),
            charge("T2", amount="5"),
        ],
    )
    assert_same_rows(
        receivables.patient_running_balance(spark, inputs.path).select(
            "transactionid", "entry_type", "balance"
        ),
        [("T1", "charge", 100.0), ("T2", "charge", 105.0), ("T1", "payment", -25.0)],
    )


def test_duplicate_charges_require_distinct_transaction_ids(spark, inputs):
    rows = [
        charge("T1"),
        charge("T1", Q2),
        charge("T2", amount="100"),
        charge("T3", amount="100.01"),
    ]
    duplicates_df = billing.duplicate_charges(
        spark, inputs.add("emr_transactions", [*rows, charge("T4", hospital="hosb")])
    )
    assert_same_rows(
        duplicates_df.select("transactionid", "first_transactionid", "times_billed"),
        [("T2", "T1", 2)],
    )


def test_readmission_and_episode_windows_include_day_30_but_not_day_31(spark, inputs):
    dates = ["2024-01-01", "2024-01-31", "2024-03-02"]
    inputs.add(
        "emr_encounters",
        [encounter(f"E{index}", encounterdate=day) for index, day in enumerate(dates)],
    )
    readmissions_df = care.readmissions_30_days(spark, inputs.path).select(
        "days_to_next", "readmitted"
    )
    assert_same_rows(readmissions_df, [(30, True), (31, False), (None, False)])
    episodes_df = care.care_episodes(
        spark, inputs.add("emr_transactions", [charge("T1")])
    )
    assert_same_rows(
        episodes_df.select("encounters", "charged"), [(2, 100.0), (1, 0.0)]
    )


def test_denial_rate_counts_only_adjudicated_claims(spark, inputs):
    records = [
        "C1,Paid,10",
        "C1,DENIED,10,late",
        "C2,Denied,5,coding",
        "C3,Paid,7",
        "C4,Pended,9",
    ]
    inputs.add(
        "claim_lines",
        make_file_line_rows(
            "hospital1", "Claim ID,Claim Status,Claim Amount,Denial Reason", *records
        ),
    )
    assert_same_rows(
        claims.claim_denial_rates(spark, inputs.path),
        [(None, None, 4, 2, 1, 2 / 3, 15.0, "coding")],
    )


def test_price_outliers_require_20_peers_and_over_3x_deviation_from_median(
    spark, inputs
):
    prices = {
        "enough": ["90", "90.01", "10", "9.99", *["30"] * 16],
        "too few": ["900", *["30"] * 18],
    }
    code_prices = [
        (code, amount) for code, amounts in prices.items() for amount in amounts
    ]
    rows = [
        charge(f"T{index}", procedurecode=code, amount=amount)
        for index, (code, amount) in enumerate(code_prices)
    ]
    outliers_df = billing.charge_price_outliers(
        spark, inputs.add("emr_transactions", rows)
    )
    assert_same_rows(
        outliers_df.select("amount", "median_amount", "peer_count"),
        [(90.01, 30.0, 20), (9.99, 30.0, 20)],
    )


def test_claim_status_durations_count_same_day_transitions(spark, inputs):
    records = [
        *["C1,Denied,2024-03-01", "C1,Submitted,2024-03-01", "C1,DENIED,2024-03-01"],
        *["C2,Submitted,2024-03-01", "C2,Paid,2024-03-11", "C2,Pended,2024-03-11"],
        *["C3,Submitted,2024-12-21", "C3,Submitted,2024-12-25", "C3,Paid,2025-01-01"],
    ]
    inputs.add(
        "claim_lines",
        make_file_line_rows("hospital1", "Claim ID,Claim Status,Status Date", *records),
    )
    assert_same_rows(
        claims.claim_status_durations(spark, inputs.path).select(
            "status", "next_status", "stays", "longest_days"
        ),
        [
            ("submitted", "denied", 1, 0),
            ("submitted", "pended", 1, 10),
            ("pended", "paid", 1, 0),
            ("submitted", None, 1, 10),
        ],
    )


def test_restatements_distinguish_new_corrected_and_withdrawn_charges(spark, inputs):
    first_load = [
        charge("repriced"),
        charge("moved", amount="20"),
        charge("spoiled", amount="3"),
    ]
    second_load = [
        charge("repriced", Q2, amount="150"),
        charge("moved", Q2, amount="20", servicedate="2024-02-01"),
        charge("spoiled", Q2, amount="3", patientid=None),
    ]
    inputs.add(
        "emr_transactions",
        [*first_load, *second_load, charge("spoiled", Q3, amount="4")],
    )
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert_same_rows(
        revenue.revenue_restatements(spark, inputs.path).drop("datasource"),
        [
            (Q1, january, 0.0, 123.0, 0.0, 0.0, 123.0),
            (Q2, january, 123.0, 0.0, 30.0, 3.0, 150.0),
            (Q2, february, 0.0, 0.0, 20.0, 0.0, 20.0),
            (Q3, january, 150.0, 4.0, 0.0, 0.0, 154.0),
            (Q3, february, 20.0, 0.0, 0.0, 0.0, 20.0),
        ],
    )


def test_city_directory_uses_latest_details_across_crawls_and_skips_empty_overwrite(
    spark, inputs, lake
):
    def make_page(load_ts, *results, **request):
        return make_api_response({"results": list(results)}, load_ts, **request)

    search = {"search_state": "ca", "search_city": "FRESNO"}
    entry1 = {"number": "1"}
    entry2 = {"number": "2"}
    inputs.add(
        "npi_search_responses",
        [
            make_page(Q1, entry1, entry1, **search),
            make_page(Q3, entry1, entry2, **search),
        ],
    )
    inputs.add(
        "npi_detail_responses",
        [
            make_page(Q2, entry1, {}, npi="1"),
            make_page(Q1, entry2, npi="1"),
            make_page(Q3, npi="1"),
        ],
    )
    directory_df = codes.npi_city_directory(spark, inputs.path, lake, city="Fresno")
    march = Q1.date()
    june = Q2.date()
    september = Q3.date()
    assert_same_rows(
        directory_df.select(
            "listed_number",
            "result_no",
            "first_listed",
            "npi_id",
            "last_name",
            "detail_date",
        ),
        [
            ("1", 1, march, "1", "", june),
            ("1", 2, march, None, "", june),
            ("2", 0, september, None, None, None),
        ],
    )
    assert codes.npi_city_directory(spark, inputs.path, lake).isEmpty()
    assert lake.table("reporting.city_directory").version == 1


def test_count_reports_are_sorted_by_count_descending(spark, inputs):
    ids = ["a", "b", "b", "b", "c", "c"]
    inputs.add("emr_patients_a", list(map(patient, ids)))
    inputs.add("emr_patients_b", [])
    inputs.add(
        "emr_encounters", [*map(encounter, ids), *[encounter("a", patientid=None)] * 3]
    )
    patient_counts_df = histories.report_patient_key_counts(spark, inputs.path)
    assert patient_counts_df.collect() == [
        ("b-hos-a", 3),
        ("c-hos-a", 2),
        ("a-hos-a", 1),
    ]
    encounter_counts_df = histories.report_encounter_patient_counts(spark, inputs.path)
    assert encounter_counts_df.collect() == [
        ("b", "hos-a", 3),
        ("c", "hos-a", 2),
        ("a", "hos-a", 1),
    ]


def test_patient_dimension_has_current_valid_rows_from_both_schemas(spark, inputs):
    inputs.add(
        "emr_patients_a",
        [
            patient("P1"),
            patient("P1", Q2, lastname="Wed"),
            patient("P2", firstname="NULL"),
        ],
    )
    inputs.add(
        "emr_patients_b",
        [in_second_layout(patient("P1")), in_second_layout(patient("P2", dob="TBD"))],
    )
    assert_same_rows(
        gold.gold_dim_patient(spark, inputs.path).select(
            "patient_key", "src_patientid", "lastname", "dob"
        ),
        [
            ("P1-hos-a", "P1", "Wed", date(1980, 5, 17)),
            ("P1-hos-b", "P1", "Example", date(1980, 5, 17)),
        ],
    )


def test_provider_and_department_dimensions_use_latest_snapshot_with_matching_keys(
    spark, inputs
):
    provider_rows = [
        make_provider_row("left"),
        *[make_provider_row("H1-1", Q2, npi="9876543210")] * 2,
        make_provider_row("H1-2", Q2, deptid=None),
    ]
    dept_rows = [
        ("D0", "Closed", Q1),
        ("D1", "Eye", Q2),
        ("D1", "Eye", Q2),
        ("D2", None, Q2),
    ]
    inputs.add(
        "emr_departments",
        [
            dict(zip(("deptid", "name", "load_ts"), row), hospital="hosa")
            for row in dept_rows
        ],
    )
    providers_df = gold.gold_dim_provider(
        spark, inputs.add("emr_providers", provider_rows)
    )
    assert_same_rows(
        providers_df, [("H1-1", "Bo", "Sample", "D1-hos-a", 9_876_543_210, "hos-a")]
    )
    assert_same_rows(
        gold.gold_dim_department(spark, inputs.path),
        [("D1-hos-a", "D1", "Eye", "hos-a")],
    )


def test_code_dimensions_exclude_invalid_codes_and_codes_with_changed_descriptions(
    spark, inputs
):
    inputs.add(
        "cpt_lines",
        make_file_line_rows(
            "list",
            "CPT Codes,Procedure Code Descriptions",
            "00100,one",
            "00200,",
            ",two",
        ),
    )
    assert_same_rows(
        gold.gold_dim_cpt_code(spark, inputs.path),
        [("00100", None, "one", None, RUN_TIME)],
    )
    inputs.add(
        "icd_responses",
        [
            *make_icd_crawl({"A": "same", "B": "old"}),
            *make_icd_crawl({"A": "same", "B": "new"}, Q2),
        ],
    )
    assert_same_rows(
        gold.gold_dim_icd(spark, inputs.path), [("A", "ICD-10", "same", RUN_TIME)]
    )


def test_npi_dimension_keeps_latest_crawl_of_each_entry(spark, inputs):
    for load_ts, name in ((Q1, "OLD"), (Q2, "NEW")):
        payload = {
            "results": [
                {
                    "number": "1",
                    "enumeration_type": "NPI-1",
                    "basic": {"last_name": name},
                }
            ]
        }
        inputs.add(
            "npi_search_responses",
            [make_api_response(payload, load_ts, search_state="CA", search_city="X")],
        )
        inputs.add(
            "npi_detail_responses", [make_api_response(payload, load_ts, npi="1")]
        )
    assert_same_rows(
        gold.gold_dim_npi(spark, inputs.path), [("1", "", "NEW", "", "", "", RUN_TIME)]
    )


def test_encounter_fact_foreign_keys_match_dimension_keys(spark, inputs):
    updated = encounter(
        "E1", Q2, hospital="hosb", providerid="PR2", procedurecode="100"
    )
    inputs.add(
        "emr_encounters",
        [encounter("E1", hospital="hosb"), updated, encounter("E2", patientid=None)],
    )
    assert_same_rows(
        marts.gold_fact_encounters(spark, inputs.path),
        [
            (
                "E1-hos-b",
                "E1",
                "P1-hos-b",
                "H2-PR2",
                "D1-hos-b",
                "00100",
                date(2024, 1, 10),
                "Inpatient",
                "hos-b",
                RUN_TIME,
            )
        ],
    )


def test_claim_fact_has_one_row_per_claim_with_milestones(spark, inputs):
    header = (
        "Claim ID,Original Claim ID,Service Date,Claim Date,Claim Status,Status Date"
    )
    records = [
        "C1,,2024-01-01,2024-01-04,Submitted,2024-01-04",
        "C1,,,,Denied,2024-01-14",
        "C2,C1,,,Pended",
        ",C1",
    ]
    fact_df = marts.gold_fact_claims(
        spark,
        inputs.add("claim_lines", make_file_line_rows("hospital2", header, *records)),
    )
    assert_same_rows(
        fact_df.select(
            "claim_key",
            "replaces_claim_key",
            "outcome",
            "days_to_file",
            "days_to_decide",
        ),
        [
            ("C1-hos-b", None, "denied", 3, 10),
            ("C2-hos-b", "C1-hos-b", "open", None, None),
        ],
    )
