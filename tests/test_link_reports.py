"""Tests for graph-based reports against hand-computed results. All people and identifiers are synthetic."""

import pytest

from tests.comparing import assert_same_rows
from tests.rows import (
    Q2,
    charge,
    encounter,
    make_file_line_rows,
    in_second_layout,
    patient,
    make_api_response,
)
from wardlake.analytics import care, claims, codes, identity, revenue


@pytest.fixture
def tangled_tree(inputs):
    """Add an ICD hierarchy with two paths from chapter to leaf, a cycle and a dangling edge."""
    nodes = {
        "chapter": {"code": "I", "child": ["block", "leaf", "leaf", "nothing"]},
        "block": {"child": ["leaf", "chapter"]},
        "leaf": {"code": "A00"},
    }
    return inputs.add(
        "icd_responses",
        [make_api_response(body, url=url) for url, body in nodes.items()],
    )


def test_transitive_closure_has_each_pair_once_at_shortest_distance(
    spark, tangled_tree
):
    edges = [
        ("chapter", "block"),
        ("chapter", "leaf"),
        ("block", "leaf"),
        ("block", "chapter"),
    ]
    assert_same_rows(
        codes.icd_hierarchy_closure(spark, tangled_tree).select(
            "ancestor_url", "descendant_url", "distance"
        ),
        [
            *((url, url, 0) for url in ("chapter", "block", "leaf")),
            *((*edge, 1) for edge in edges),
        ],
    )


def test_rollup_counts_charge_once_per_ancestor_despite_multiple_paths(
    spark, inputs, tangled_tree
):
    rows = [
        charge("T1", icdcode="A00"),
        charge("T2", icdcode="A00", paidamount="7"),
        charge("T3", icdcode="a00"),
    ]
    assert_same_rows(
        revenue.revenue_by_icd_hierarchy(
            spark, inputs.add("emr_transactions", [*rows, charge("T4")])
        ),
        [
            (*node, 2, 1, 200.0, 7.0)
            for node in (("chapter", "I"), ("block", None), ("leaf", "A00"))
        ],
    )


def test_diagnosis_pairs_require_at_least_three_shared_encounters(spark, inputs):
    visits = {
        "E1": ["A", " a", "B", "C"],
        "E2": ["A", "B", "C"],
        "E3": ["A", "b"],
        "E4": ["A"],
        "E5": ["D"],
    }
    rows = [
        charge(visit + code, encounterid=visit, icdcode=code)
        for visit in visits
        for code in visits[visit]
    ]
    assert_same_rows(
        codes.diagnosis_pairs(spark, inputs.add("emr_transactions", rows)),
        [("A", "B", 3, 4, 3, 1.25)],
    )


def test_identity_clusters_link_across_loads_and_ignore_placeholder_values(
    spark, inputs
):
    rows = [
        patient("P1", ssn="123-45-6789"),
        patient("P2", ssn="123456789"),
        patient("P2", Q2, phonenumber="(202) 555-0143"),
        patient("P3", phonenumber="202-555-0143", dob="1950-01-01", ssn="000-00-0000"),
        patient("P4", ssn="000-00-0000"),
    ]
    inputs.add(
        "emr_patients_b", [in_second_layout(patient("P1", phonenumber="2025550143"))]
    )
    assert_same_rows(
        identity.patient_identity_clusters(spark, inputs.add("emr_patients_a", rows)),
        [
            *((key, "P1-hos-a", 3) for key in ("P1-hos-a", "P2-hos-a", "P1-hos-b")),
            *((key, key, 1) for key in ("P3-hos-a", "P4-hos-a")),
        ],
    )


def test_resubmission_chains_resolve_root_claim_or_flag_cycle(spark, inputs):
    records = [
        "A,unknown,2024-01-01",
        "B,A,2024-01-11",
        "C,B,TBD",
        "D,D,2024-01-01",
        "E,D,2024-01-02",
    ]
    lines = make_file_line_rows(
        "hospital1/claims.csv", "Claim ID,Original Claim ID,Claim Date", *records
    )
    assert_same_rows(
        claims.claim_resubmission_chains(spark, inputs.add("claim_lines", lines)).drop(
            "datasource"
        ),
        [
            ("A", "A", 1, 0, False),
            ("B", "A", 2, 10, False),
            ("C", "A", 3, None, False),
            ("D", None, None, None, True),
            ("E", None, None, None, True),
        ],
    )


def test_referrals_within_30_days_propagate_pagerank(spark, inputs):
    encounter_dates = {"A": "2024-01-01", "B": "2024-01-31", "C": "2024-03-02"}
    rows = [
        encounter(key, providerid=key, encounterdate=day)
        for key, day in encounter_dates.items()
    ]
    unreferred_rank = referred_rank = 1 / 3
    for _ in range(20):
        base_rank = 0.05 + 0.85 * (referred_rank + unreferred_rank) / 3
        unreferred_rank, referred_rank = base_rank, base_rank + 0.85 * unreferred_rank
    assert_same_rows(
        care.provider_referral_rank(spark, inputs.add("emr_encounters", rows)).drop(
            "hospital"
        ),
        [
            ("A", 0, 1, unreferred_rank),
            ("B", 1, 0, referred_rank),
            ("C", 0, 0, unreferred_rank),
        ],
    )
