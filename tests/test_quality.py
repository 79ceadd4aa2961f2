"""Test data quality checks: quarantine, rejection and masking. All invalid rows and patient data are synthetic."""

import json
from hashlib import sha256

import pytest

from tests.comparing import assert_same_rows
from tests.rows import (
    Q1,
    Q2,
    charge,
    make_file_line_rows,
    make_icd_crawl,
    in_second_layout,
    patient,
)
from wardlake.plans import gold, lakehouse, marts
from wardlake.quality import deliveries
from wardlake.sources.schemas import INCREMENTAL_EXTRACTS


@pytest.fixture
def extracts(inputs):
    for extract in INCREMENTAL_EXTRACTS:
        inputs.add(extract.table, [])
    return inputs


def test_strict_mode_accepts_exact_duplicates_but_rejects_conflicting_rows(
    spark, extracts, lake
):
    extracts.add(
        "emr_transactions", [charge("T1"), charge("T1"), charge("T1", Q2, amount="1")]
    )
    duplicates_df = deliveries.merge_source_conflicts(spark, extracts.path, strict=True)
    assert_same_rows(duplicates_df, [("transactions", "hosa", Q1, "T1", 2, 1, "")])
    extracts.add("emr_transactions", [charge("T1", Q2, payorid=None)])
    with pytest.raises(
        deliveries.ConflictingLoadError, match="T1 disagree in amount,payorid"
    ):
        lakehouse.lakehouse_full_run(spark, extracts.path, lake, strict=True)
    assert lake.tables() == []


def test_invalid_rows_are_quarantined_with_raw_values_and_failed_columns(
    spark, extracts, lake
):
    invalid = patient("P1", firstname="Null", dob="1980-02-30")
    corrected = patient("P1", Q2)
    extracts.add(
        "emr_patients_b", [in_second_layout(invalid), in_second_layout(corrected)]
    )
    report_df = deliveries.quarantine_report(spark, extracts.path, lake)
    assert_same_rows(
        report_df,
        [("patients", "hosb", Q1, column, 1, 1) for column in ("dob", "firstname")],
    )
    (failed_row,) = lake.read("quarantine.failed_rows").collect()
    assert (
        failed_row.failed_columns == ["dob", "firstname"]
        and failed_row.raw_values["dob"] == "1980-02-30"
    )


def test_malformed_claim_records_are_quarantined_with_file_and_line_number(
    spark, inputs, lake
):
    inputs.add(
        "claim_lines",
        make_file_line_rows("file", "A,B", '1,"2,3"', "1", "", "1,2,", '1,"2,3"'),
    )
    assert_same_rows(
        deliveries.claims_file_audit(spark, inputs.path, lake),
        [("file", Q1, 2, 4, 1, 1, 1, 1)],
    )
    rejects_df = lake.read("quarantine.claim_rejects").select(
        "file_path", "line_no", "line_text"
    )
    assert_same_rows(rejects_df, [("file", 3, "1"), ("file", 5, "1,2,")])


def test_masked_dimension_removes_identifiers_and_suppresses_small_groups(
    spark, extracts, lake
):
    extracts.add(
        "emr_patients_a",
        [
            *(patient(f"P{n}") for n in range(5)),
            patient("P0"),
            patient("P5", gender="m"),
        ],
    )
    masked_df = gold.gold_dim_patient_masked(
        spark, extracts.path, lake, salt="made-up salt"
    )
    tokens = [sha256(f"made-up salt|P{n}-hos-a".encode()).hexdigest() for n in range(6)]
    unsuppressed_rows = [(token, "hos-a", "F", 1980, False) for token in tokens[:5]]
    assert_same_rows(
        masked_df, [*unsuppressed_rows, (tokens[5], "hos-a", None, None, True)]
    )
    (table,) = lake.tables()
    assert table.name == "masked.dim_patient" and "salt" not in json.dumps(table.notes)


def test_crosswalk_normalizes_code_only_when_match_is_unambiguous(spark, inputs):
    inputs.add(
        "cpt_lines",
        make_file_line_rows(
            "file", "CPT Codes,Procedure Code Descriptions", "00100,one", "00100,again"
        ),
    )
    inputs.add(
        "icd_responses",
        make_icd_crawl({"A01.1": "one", "B1.23": "two", "B12.3": "three"}),
    )
    diagnoses = ["A01.1", "a011", "B123", "Z99", None]
    inputs.add(
        "emr_transactions",
        [charge(str(code), icdcode=code, procedurecode="100") for code in diagnoses],
    )
    assert_same_rows(
        marts.gold_code_crosswalk(spark, inputs.path).drop("fk_column", "charged"),
        [
            ("100", "00100", "respelled", 5),
            ("A01.1", "A01.1", "exact", 1),
            ("a011", "A01.1", "respelled", 1),
            ("B123", None, "ambiguous", 1),
            ("Z99", None, "unknown", 1),
        ],
    )
