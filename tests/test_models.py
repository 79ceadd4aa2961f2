"""Tests that models score every eligible row and outperform simple baselines on held-out data.

The patients in the record linkage tests are synthetic.
"""

import random
import string
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    charge,
    encounter,
    make_file_line_rows,
    in_second_layout,
    patient,
    make_provider_row,
)
from wardlake.models import (
    anomalies,
    denials,
    forecast,
    linkage,
    payments,
    readmissions,
    segments,
)


@pytest.fixture
def large(samples):
    return str(samples / "sf0.1")


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def roc_area(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_denial_model_scores_every_original_claim_since_cutoff(spark, tables):
    expected_sql = """SELECT datasource, claim_id, outcome, true FROM claims
        WHERE original_claim_id IS NULL AND claim_date >= '2024-07-01'"""
    scores_df = denials.claim_denial_model(spark, tables)
    range_check_df = scores_df.withColumn(
        "denial_probability", col("denial_probability").between(0, 1)
    )
    assert_same_rows(range_check_df, run_sql(tables, expected_sql, "claims"))


def test_denial_model_auc_beats_random_baseline(spark, large, lake):
    adjudicated_pdf = to_pandas(
        denials.claim_denial_model(spark, large, lake).where("outcome != 'open'")
    )
    auc = roc_area(
        adjudicated_pdf.outcome == "denied", adjudicated_pdf.denial_probability
    )
    assert auc >= 0.66
    assert lake.read("models.claim_denial_quality").first().roc_area == pytest.approx(
        auc, abs=1e-3
    )


def test_denial_model_has_no_target_leakage(spark, inputs):
    header = "Claim ID,Payor ID,Claim Date,Claim Status,Paid Amount,Denial Reason"
    templates = ["PAY1,{},Denied,0.00,Late", "PAY1,{},Paid,90.00,"]
    train_records = [
        f"C{number},{templates[number % 2].format('2024-01-01')}"
        for number in range(40)
    ]
    test_records = [
        f"N{number},{template.format('2024-08-01')}"
        for number, template in enumerate(templates)
    ]
    inputs.add(
        "claim_lines",
        make_file_line_rows("hospital1", header, *train_records, *test_records),
    )
    first, second = denials.claim_denial_model(spark, inputs.path).collect()
    assert (
        first.outcome != second.outcome
        and first.denial_probability == second.denial_probability
    )


def test_payment_model_scores_every_charge_since_cutoff(spark, tables):
    expected_sql = """SELECT hospital, transactionid, amount::DOUBLE, if(paiddate IS NULL, NULL, paidamount::DOUBLE), true
        FROM charges WHERE amount > 0 AND servicedate >= '2024-07-01'"""
    scores_df = payments.expected_payment_model(spark, tables)
    range_check_df = scores_df.withColumn(
        "expected_payment", col("expected_payment") >= 0
    )
    assert_same_rows(range_check_df, run_sql(tables, expected_sql, "charges"))


def test_payment_model_mae_beats_flat_rate_baseline(spark, large, lake):
    baseline_sql = """SELECT sum(paidamount) / sum(amount) FROM charges
        WHERE amount > 0 AND paidamount IS NOT NULL AND servicedate < '2024-07-01' AND paiddate < '2024-07-01'"""
    ((flat_rate,),) = run_sql(large, baseline_sql, "charges")
    settled_pdf = to_pandas(
        payments.expected_payment_model(spark, large, lake).dropna()
    )
    mae = (settled_pdf.expected_payment - settled_pdf.actual_payment).abs().mean()
    baseline_mae = (
        (settled_pdf.amount * flat_rate - settled_pdf.actual_payment).abs().mean()
    )
    assert mae <= 0.7 * baseline_mae
    saved_metrics = lake.read("models.expected_payment_quality").first()
    assert list(saved_metrics) == pytest.approx([len(settled_pdf), mae, baseline_mae])


def test_readmission_model_scores_every_admission_since_cutoff(spark, tables):
    expected_sql = """SELECT hospital, encounterid, encounterdate, readmitted, true FROM readmissions_30_days
        WHERE encounterdate >= '2024-07-01'"""
    scores_df = readmissions.readmission_risk_model(spark, tables).withColumn(
        "risk", col("risk").between(0, 1)
    )
    assert_same_rows(scores_df, run_sql(tables, expected_sql, "readmissions_30_days"))


def test_readmission_model_meets_auc_and_calibration_thresholds(spark, large):
    labeled_pdf = to_pandas(
        readmissions.readmission_risk_model(spark, large).where(
            "encounterdate <= '2024-11-30'"
        )
    )
    assert roc_area(labeled_pdf.readmitted, labeled_pdf.risk) >= 0.6
    assert abs(labeled_pdf.risk.mean() - labeled_pdf.readmitted.mean()) <= 0.07


def test_every_billed_patient_is_assigned_a_segment(spark, tables):
    expected_sql = """
        SELECT hospital, patientid, count(DISTINCT encounterid), coalesce(sum(amount), 0)::DOUBLE,
               (coalesce(sum(amount), 0) - coalesce(sum(paidamount), 0))::DOUBLE,
               DATE '2024-12-31' - max(servicedate), true
        FROM charges WHERE patientid IS NOT NULL AND servicedate IS NOT NULL GROUP BY ALL"""
    patients_df = segments.patient_segments(spark, tables).withColumn(
        "segment", col("segment").between(0, 4)
    )
    assert_same_rows(patients_df, run_sql(tables, expected_sql, "charges"))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, samples, lake, size
):
    result_df = segments.patient_segments(spark, str(samples / size), lake)
    patients_pdf = to_pandas(result_df)
    log_features = np.log1p(patients_pdf[list(segments.MEASURES)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(patients_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == patients_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[patients_pdf.index, patients_pdf.segment].sum()
        <= 0.4 * scaled_features.size
    )
    assert_same_rows(
        segments.assign_segments(
            result_df.drop("segment"), lake.read(segments.MODEL_TABLE)
        ),
        result_df,
    )


def test_segments_are_ordered_by_charges_with_fewer_patients_than_clusters(
    spark, inputs
):
    inputs.add(
        "emr_transactions", [charge("T1"), charge("T2", patientid="P2", amount="5")]
    )
    patients_df = segments.patient_segments(spark, inputs.path)
    assert_same_rows(patients_df.select("patientid", "segment"), [("P1", 1), ("P2", 0)])


def test_forecast_covers_every_known_department_and_day(spark, tables):
    expected_sql = """
        SELECT hospital, departmentid, day::DATE, count(*) FILTER (encounterdate = day), true
        FROM encounters, range(DATE '2024-09-02', DATE '2024-09-30', INTERVAL 1 DAY) days(day)
        WHERE departmentid IS NOT NULL GROUP BY ALL HAVING min(encounterdate) < '2024-09-02'"""
    forecast_df = forecast.encounter_volume_forecast(spark, tables)
    range_check_df = forecast_df.withColumn(
        "forecast_encounters", col("forecast_encounters") >= 0
    )
    assert_same_rows(range_check_df, run_sql(tables, expected_sql, "encounters"))


def test_forecast_beats_trailing_mean_baseline(spark, large):
    baseline_sql = """SELECT hospital, count(*) / 56 FROM encounters
        WHERE departmentid IS NOT NULL AND DATE '2024-09-02' - encounterdate BETWEEN 1 AND 56 GROUP BY ALL"""
    forecast_pdf = to_pandas(forecast.encounter_volume_forecast(spark, large))
    totals_pdf = forecast_pdf.groupby(
        ["hospital", "forecast_date"], as_index=False
    ).sum(numeric_only=True)
    baseline = totals_pdf.hospital.map(dict(run_sql(large, baseline_sql, "encounters")))
    total_abs_error = (
        (totals_pdf.forecast_encounters - totals_pdf.actual_encounters).abs().sum()
    )
    assert (
        total_abs_error <= 0.75 * (baseline - totals_pdf.actual_encounters).abs().sum()
    )


def test_forecast_reproduces_weekly_seasonality_without_lookahead(spark, inputs):
    dates = [date(2024, 9, 2) - timedelta(weeks=weeks) for weeks in range(1, 9)] * 3 + [
        date(2024, 9, 3)
    ] * 50
    inputs.add(
        "emr_encounters",
        [encounter(f"E{n}", encounterdate=str(day)) for n, day in enumerate(dates)],
    )
    forecast_df = forecast.encounter_volume_forecast(spark, inputs.path, days=2)
    assert_same_rows(
        forecast_df.select("actual_encounters", "forecast_encounters"),
        [(0, 3.0), (50, 0.0)],
    )


def test_record_linkage_distinguishes_duplicates_from_housemates(spark, inputs):
    rng = random.Random(6)

    def random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    def make_person():
        fields = {
            name: random_string(string.ascii_lowercase, 9)
            for name in ("firstname", "lastname", "address")
        }
        dob = date(1930, 1, 1) + timedelta(rng.randrange(30_000))
        return fields | {
            "dob": str(dob),
            "ssn": "9" + random_string(string.digits, 8),
            "phonenumber": random_string(string.digits, 10),
        }

    people_a = [make_person() for _ in range(600)]
    duplicates = []
    for person in people_a[:200]:
        changed_col = rng.choice(["ssn", "phonenumber", "address"])
        typo_col = rng.choice(["firstname", "lastname"])
        duplicates.append(
            person
            | {
                changed_col: rng.choice([None, make_person()[changed_col]]),
                typo_col: person[typo_col][1:],
            }
        )
    housemates = [
        make_person()
        | {key: person[key] for key in ("lastname", "phonenumber", "address")}
        for person in people_a[400:]
    ]
    walk_ins = [
        make_person()
        | {"ssn": "000-00-0000", "dob": "1900-01-01", "address": "Front Desk"}
        for _ in range(300)
    ]
    people_b = [*duplicates, *housemates, *walk_ins, dict.fromkeys(make_person())]
    inputs.add(
        "emr_patients_a",
        [patient(f"P{n}", **values) for n, values in enumerate(people_a)],
    )
    inputs.add(
        "emr_patients_b",
        [
            in_second_layout(patient(f"P{n}", **values))
            for n, values in enumerate(people_b)
        ],
    )

    pairs = linkage.patient_match_model(spark, inputs.path).collect()
    matches = {
        (pair.patient_key_a, pair.patient_key_b)
        for pair in pairs
        if pair.match_probability >= 0.9
    }
    assert matches == {(f"P{n}-hos-a", f"P{n}-hos-b") for n in range(len(duplicates))}
    assert len(pairs) < 2 * len(people_b)


def test_blocking_pairs_name_variants_even_when_housemate_sorts_first(spark, inputs):
    household = {
        "lastname": "Example",
        "phonenumber": "202-555-0143",
        "address": "1 Sample Road",
    }
    people = [
        ("P0", "Zed", "1950-01-01"),
        ("P1", "Katherine", "1980-05-17"),
        ("P2", "Katharine", "1980-05-18"),
    ]
    inputs.add(
        "emr_patients_a",
        [
            patient(key, firstname=name, dob=dob, **household)
            for key, name, dob in people
        ],
    )
    pairs_df = linkage.patient_match_model(spark, inputs.add("emr_patients_b", []))
    assert ("P1-hos-a", "P2-hos-a") in pairs_df.select(
        "patient_key_a", "patient_key_b"
    ).collect()


def test_record_linkage_classifies_unambiguous_sample_pairs(spark, large):
    pairs_pdf = to_pandas(linkage.patient_match_model(spark, large))
    matches_pdf = pairs_pdf[
        (pairs_pdf.ssn_agreement == "same") & (pairs_pdf.dob_agreement == "same")
    ]
    non_matches_pdf = pairs_pdf[
        (pairs_pdf.firstname_agreement == "different")
        & (pairs_pdf.dob_agreement == "different")
    ]
    assert (matches_pdf.match_probability >= 0.9).mean() >= 0.99
    assert (non_matches_pdf.match_probability <= 0.1).mean() >= 0.99


def test_outlier_providers_are_flagged_with_correct_leading_signal(spark, inputs):
    rng = random.Random(7)
    outlier_signals = {"dear": "price", "busy": "volume", "exotic": "mix"}
    providers = [*outlier_signals, *(f"PR{number}" for number in range(30))]
    charges = [
        charge("odd 1", providerid=None),
        charge("odd 2", providerid="unlisted", servicedate=None),
    ]
    for name in providers:
        for line in range(rng.randrange(40, 60) * (8 if name == "busy" else 1)):
            code = 999 if name == "exotic" else rng.choice([100, 100, 200, 300])
            amount = code * rng.uniform(0.9, 1.1) * (2 if name == "dear" else 1)
            charges.append(
                charge(
                    f"{name} {line}",
                    providerid=name,
                    procedurecode=str(code),
                    amount=f"{amount:.2f}",
                )
            )
    inputs.add("emr_providers", [make_provider_row(f"H1-{name}") for name in providers])

    scores = anomalies.provider_billing_anomalies(
        spark, inputs.add("emr_transactions", charges)
    ).collect()
    assert {row.providerid for row in scores} == {*providers, "unlisted"}
    assert {
        row.providerid: row.leading_signal for row in scores if row.flagged
    } == outlier_signals
