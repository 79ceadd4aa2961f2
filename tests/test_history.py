"""Tests for the SCD Type 2 and upsert merge rules, checked against row-by-row reference implementations."""

import random
from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from tests.rows import LOADS, Q1, Q2, Q3
from wardlake.functions.parsing import moment
from wardlake.operators.history import History, trace_changes, trace_states
from wardlake.operators.upserts import upsert_retiring, build_validity_periods

SCHEMA = "key string, a string, b int, load_ts timestamp_ntz"
DEFAULT_HISTORY = History("key")
HISTORIES = {
    "gathered": DEFAULT_HISTORY,
    "some keys crowded": replace(
        DEFAULT_HISTORY, trace=partial(trace_changes, crowded_rows=4)
    ),
    "all keys crowded": replace(
        DEFAULT_HISTORY, trace=partial(trace_changes, crowded_rows=0)
    ),
}
NULL_SAFE_HISTORY = replace(DEFAULT_HISTORY, trace=trace_states)


def generate_random_batches(seed, num_keys=300):
    """Generate low-cardinality rows with many nulls so that every match and mismatch case occurs."""
    rng = random.Random(seed)
    ids = [None, *map(str, range(num_keys))]
    return [
        (
            rng.choice(ids),
            rng.choice([None, "x", "x", "y"]),
            rng.choice([None, 1, 1, 2]),
            rng.choice(LOADS),
        )
        for _ in range(num_keys * 5)
    ]


def reference_history(source_rows):
    def has_changed(new, old):
        differs = any(None not in pair and pair[0] != pair[1] for pair in zip(new, old))
        return new[0] is not None and new[0] == old[0] and differs

    versions = []
    for load_ts in LOADS:
        incoming = [row[:3] for row in source_rows if row[3] == load_ts]
        for version in versions:
            if version[5] and any(has_changed(row, version) for row in incoming):
                version[4:] = load_ts, False
        current_keys = {version[0] for version in versions if version[5]} - {None}
        versions += [
            [*row, load_ts, load_ts, True]
            for row in incoming
            if row[0] not in current_keys
        ]
    return versions


def reference_history_null_safe(source_rows):
    versions = []
    for load_ts in LOADS:
        for key in {row[0] for row in source_rows if row[3] == load_ts}:
            incoming_state = {
                row[:3] for row in source_rows if row[0] == key and row[3] == load_ts
            }
            current_versions = [
                version for version in versions if version[0] == key and version[5]
            ]
            if incoming_state != {tuple(version[:3]) for version in current_versions}:
                for version in current_versions:
                    version[4:] = load_ts, False
                versions += [[*row, load_ts, load_ts, True] for row in incoming_state]
    return versions


@pytest.mark.parametrize("way", HISTORIES)
def test_full_build_matches_sequential_merges(spark, way):
    source_rows = generate_random_batches(seed=1)
    assert_same_rows(
        HISTORIES[way].build(spark.createDataFrame(source_rows, SCHEMA)),
        reference_history(source_rows),
    )


def test_null_safe_rule_tracks_every_state_change(spark):
    source_rows = [row for row in generate_random_batches(seed=2) if row[0] is not None]
    assert_same_rows(
        NULL_SAFE_HISTORY.build(spark.createDataFrame(source_rows, SCHEMA)),
        reference_history_null_safe(source_rows),
    )


@pytest.mark.parametrize(
    "history", [DEFAULT_HISTORY, NULL_SAFE_HISTORY], ids=["standard", "null safe"]
)
def test_incremental_merge_matches_full_build(spark, history):
    source_df = spark.createDataFrame(generate_random_batches(seed=3), SCHEMA).dropna(
        subset="key"
    )
    is_early = col("load_ts") <= moment(Q2)
    existing_df = history.build(source_df.filter(is_early))
    merged_df = history.merge(
        existing_df.filter("is_current"), source_df.filter(~is_early)
    )
    assert_same_rows(
        merged_df.union(existing_df.filter("NOT is_current")), history.build(source_df)
    )


def test_standard_rule_edge_cases(spark):
    source_rows = [
        *[("vanishing", "x", 1, Q1), ("vanishing", None, 1, Q2)],
        *[
            ("half closed", "x", 1, Q1),
            ("half closed", "y", 1, Q1),
            ("half closed", "x", 1, Q2),
        ],
        *[("back", "x", 1, Q1), ("back", "y", 1, Q2), ("back", "x", 1, Q3)],
        *[(None, "x", 1, Q1), (None, "y", 1, Q2)],
    ]
    versions_df = DEFAULT_HISTORY.build(
        spark.createDataFrame(source_rows, SCHEMA)
    ).drop("b")
    assert_same_rows(
        versions_df,
        [
            ("vanishing", "x", Q1, Q1, True),
            ("half closed", "x", Q1, Q1, True),
            ("half closed", "y", Q1, Q2, False),
            ("back", "x", Q1, Q2, False),
            ("back", "y", Q2, Q3, False),
            ("back", "x", Q3, Q3, True),
            (None, "x", Q1, Q1, True),
            (None, "y", Q2, Q2, True),
        ],
    )
    assert_same_rows(
        DEFAULT_HISTORY.as_of(versions_df, moment(Q2))
        .filter("key = 'back'")
        .select("a"),
        [("y",)],
    )


def test_upsert_overwrites_and_expires_codes_with_changed_descriptions(spark):
    rng = random.Random(4)
    source_rows = [
        (str(rng.randrange(150)), rng.choice("aaabc"), rng.randrange(4), True)
        for _ in range(600)
    ]
    expected = []
    for load in range(4):
        batch = [row for row in source_rows if row[2] == load]
        for existing_row in expected:
            if changed_texts := {
                text for code, text, *_ in batch if code == existing_row[0]
            } - {existing_row[1]}:
                existing_row[1:] = min(changed_texts), load, False
        existing_codes = {existing_row[0] for existing_row in expected}
        expected += [list(row) for row in batch if row[0] not in existing_codes]

    upsert = partial(
        upsert_retiring, key="code", value="text", updated="load", current="is_current"
    )
    source_df = spark.createDataFrame(
        source_rows, "code string, text string, load int, is_current boolean"
    )
    assert_same_rows(upsert(None, source_df), expected)
    assert_same_rows(
        upsert(
            upsert(None, source_df.filter("load < 2")), source_df.filter("load >= 2")
        ),
        expected,
    )


def test_validity_period_ends_when_value_changes_or_key_is_removed(spark):
    jan, feb, mar, apr = snapshot_dates = [
        date(2024, month, 1) for month in (1, 2, 3, 4)
    ]
    rows = [
        ("A", "x", jan),
        ("A", "x", feb),
        ("A", "y", mar),
        ("B", "x", jan),
        ("B", "x", mar),
        ("B", "x", apr),
    ]
    snapshots_df = spark.createDataFrame(
        rows, "code string, text string, listed_on date"
    )
    snapshots_df = snapshots_df.withColumn("valid_from", col("listed_on"))
    assert_same_rows(
        build_validity_periods(
            snapshots_df, list(map(str, snapshot_dates)), key="code", value="text"
        ),
        [
            ("A", jan, mar, "x", False, "changed"),
            ("A", mar, apr, "y", False, "removed"),
            ("B", jan, feb, "x", False, "removed"),
            ("B", mar, None, "x", True, None),
        ],
    )
