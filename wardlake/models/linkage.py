"""Unsupervised probabilistic record linkage for patient records.

Implements the Fellegi-Sunter model (1969) with Winkler's third class: a record pair is a match, two members
of the same household, or unrelated, and field agreements are conditionally independent given the class. The
model is fitted by expectation maximisation (EM). Spark generates, compares and scores the pairs; fitting needs
only the count of each agreement pattern, and there are at most 4^6 patterns.
"""

from collections.abc import Iterable
from itertools import combinations
from math import comb, prod
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    isnull,
    least,
    levenshtein,
    lit,
    md5,
    pmod,
    unhex,
    when,
    xxhash64,
)

from wardlake.functions.keys import datasource, global_key
from wardlake.functions.logic import map_lookup
from wardlake.functions.people import (
    normalize_text,
    full_name,
    known_birth_date,
    known_phone,
    known_ssn,
)
from wardlake.operators.graph import build_star_edges
from wardlake.operators.joins import lookup
from wardlake.operators.shaping import literal_dataframe
from wardlake.operators.similarity import find_similar_texts
from wardlake.sources.extracts import read_latest_records
from wardlake.storage.lake import Lake, Source
from wardlake.storage.scratch import materialize

MODEL_TABLE = "models.patient_match"
# Fields to compare, each with the maximum edit distance at which two values count as 'close'.
COMPARISON_FIELDS = {
    "firstname": 2,
    "lastname": 2,
    "dob": 1,
    "ssn": 1,
    "phonenumber": 1,
    "address": 3,
}
# Agreement levels for two values. If either is null the level is 'missing', which does not affect the score.
AGREEMENT_LEVELS = ("same", "close", "different")
# Values of these fields may be shared within a household or, through data errors, by unrelated patients.
CONTACT_FIELDS = ("ssn", "phonenumber", "address")
# Records that match on every field of a blocking key are compared. The more selective keys link a patient's
# records when a broader block's smallest patient key belongs to someone else.
BLOCKING_KEYS = (
    *((name,) for name in CONTACT_FIELDS),
    *combinations(COMPARISON_FIELDS, 2),
    ("firstname", "lastname", "dob"),
)
PAIR_CLASSES = ("match", "household", "strangers")
# Fields that household members may share. On all other fields they agree at the same rate as unrelated patients.
HOUSEHOLD_FIELDS = ("lastname", "phonenumber", "address")

_MODEL_SCHEMA = (
    "pair_class string, pairs double, rates map<string, map<string, double>>"
)
_MAX_NAME_EDIT_DISTANCE = 2
_FIT_ITERATIONS = 200


class AgreementPatterns(NamedTuple):
    """Pair counts (``pairs``) per agreement pattern. ``shown[pattern, field, level]`` one-hot encodes the levels."""

    shown: np.ndarray
    pairs: np.ndarray

    def rates(self, membership: np.ndarray | float = 1.0) -> np.ndarray:
        """Estimate a class's level probabilities per field, given its membership weight for each pattern."""
        smoothed_counts = (
            np.einsum("p,pfl->fl", self.pairs * membership, self.shown) + 0.5
        )
        return smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)

    def agrees(self, field: str) -> np.ndarray:
        """Return a boolean mask of the patterns in which the field is 'same' or 'close'."""
        return self.shown[
            :,
            list(COMPARISON_FIELDS).index(field),
            : AGREEMENT_LEVELS.index("different"),
        ].any(axis=1)


def patient_match_model(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Score the probability that two patient records, within or across hospitals, belong to the same person.

    Each pair includes its per-field agreement levels and ``match_probability``. A person's records are linked
    transitively, so not every combination is returned. The model is written to ``models.patient_match``.
    """
    records = materialize(_read_normalized_patients(spark, source))
    record_count = records.count()
    candidates = materialize(compare_pairs(generate_candidate_pairs(records), records))
    random_pairs = compare_pairs(_sample_random_pairs(records, record_count), records)

    classes = fit_match_classes(
        _count_agreement_patterns(candidates),
        _count_agreement_patterns(random_pairs),
        all_pairs=comb(record_count, 2),
    )
    model = (
        (lake or Lake.scratch(spark))
        .table(MODEL_TABLE)
        .replace(literal_dataframe(spark, classes, _MODEL_SCHEMA))
    )
    return score_pairs(candidates, model).withColumnsRenamed(
        {name: f"{name}_agreement" for name in COMPARISON_FIELDS}
    )


def generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Generate candidate pairs by blocking, with the smaller patient key first.

    Each record is paired with the smallest key in its block, which connects the block without a full self-join.
    Similar names that share a birth date, SSN, phone number or address are also paired, by their smallest keys.
    """

    def explode_blocks(blocking_keys: Iterable[tuple[str, ...]]) -> DataFrame:
        keys = [
            concat(lit(f"{fields}"), *[concat(lit("|"), field) for field in fields])
            for fields in blocking_keys
        ]
        return records.select(
            "*", explode(array(*(unhex(md5(key)) for key in keys))).alias("block")
        )

    block_members = explode_blocks(BLOCKING_KEYS).select(
        col("patient_key").alias("node"), "block"
    )
    with_names = explode_blocks(
        (field,) for field in ("dob", *CONTACT_FIELDS)
    ).withColumn("text", full_name())
    names = materialize(
        with_names.dropna(subset=["block", "text"])
        .groupBy("block", "text")
        .agg(F.min("patient_key"))
    )
    multi_name_blocks = lookup(
        names,
        names.groupBy("block").count().filter("count > 1"),
        ["block"],
        "left_semi",
    )
    similar = find_similar_texts(
        multi_name_blocks, multi_name_blocks, _MAX_NAME_EDIT_DISTANCE
    ).filter(col("left_text") < col("right_text"))
    for side in ("left", "right"):
        similar = lookup(
            similar,
            names.toDF("block", f"{side}_text", side),
            [f"{side}_text", "block"],
        )
    fuzzy_pairs = similar.select(greatest("left", "right"), least("left", "right"))
    return (
        build_star_edges(block_members)
        .union(fuzzy_pairs)
        .select("low", "high")
        .distinct()
        .toDF("patient_key_a", "patient_key_b")
    )


def compare_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the agreement level of every comparison field for each pair of patient keys."""
    for side in "ab":
        suffixed = records.toDF(*[f"{name}_{side}" for name in records.columns])
        pairs = lookup(pairs, suffixed, [f"patient_key_{side}"])
    return pairs.select(
        "patient_key_a", "patient_key_b", *map(_agreement_level, COMPARISON_FIELDS)
    )


def fit_match_classes(
    candidate_patterns: AgreementPatterns,
    random_patterns: AgreementPatterns,
    all_pairs: int,
) -> list[dict]:
    """Estimate the pair count and per-field agreement rates for each of ``PAIR_CLASSES``.

    Blocking biases candidates towards agreement, so they cannot be used to estimate chance agreement between
    unrelated patients. Those rates come from the random pairs, and only the other two classes are fitted.
    """
    is_match = (
        candidate_patterns.agrees("firstname")
        & candidate_patterns.agrees("lastname")
        & candidate_patterns.agrees("dob")
    )
    is_household = ~is_match & (
        candidate_patterns.agrees("phonenumber") | candidate_patterns.agrees("address")
    )
    memberships = np.array([is_match, is_household], dtype=float)
    chance_rates = random_patterns.rates()
    is_household_field = np.isin(list(COMPARISON_FIELDS), HOUSEHOLD_FIELDS)[:, None]
    for _ in range(_FIT_ITERATIONS):
        class_sizes = (
            np.append(memberships @ candidate_patterns.pairs, float(all_pairs)) + 0.5
        )
        match_rates, household_rates = map(candidate_patterns.rates, memberships)
        rates = np.array(
            [
                match_rates,
                np.where(is_household_field, household_rates, chance_rates),
                chance_rates,
            ]
        )
        expected_counts = class_sizes[:, None] * np.exp(
            np.einsum("pfl,cfl->cp", candidate_patterns.shown, np.log(rates))
        )
        memberships = (expected_counts / expected_counts.sum(axis=0))[:-1]

    def rates_to_dict(field_rates: list[list[float]]) -> dict:
        return {
            field: dict(zip(AGREEMENT_LEVELS, level_rates))
            for field, level_rates in zip(COMPARISON_FIELDS, field_rates)
        }

    fitted = zip(PAIR_CLASSES, class_sizes.tolist(), rates.tolist())
    return [
        {"pair_class": name, "pairs": size, "rates": rates_to_dict(field_rates)}
        for name, size, field_rates in fitted
    ]


def score_pairs(comparisons: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``match_probability`` column. ``model`` has one row per class."""
    expected_counts = {}
    for pair_class, pair_count, rates in model.collect():
        factors = [
            coalesce(map_lookup(col(field), rates[field]).cast("double"), lit(1.0))
            for field in COMPARISON_FIELDS
        ]
        expected_counts[pair_class] = prod(factors, start=lit(pair_count))
    return comparisons.withColumn(
        "match_probability", expected_counts["match"] / sum(expected_counts.values())
    )


def _sample_random_pairs(records: DataFrame, record_count: int) -> DataFrame:
    """Sample pseudo-random record pairs by hash-bucketing the patient keys."""
    bucket = pmod(xxhash64("patient_key"), lit(record_count // 2 + 1))
    bucket_bounds = records.groupBy(bucket).agg(
        F.min("patient_key"), F.max("patient_key")
    )
    return bucket_bounds.toDF("bucket", "patient_key_a", "patient_key_b").filter(
        "patient_key_a != patient_key_b"
    )


def _count_agreement_patterns(comparisons: DataFrame) -> AgreementPatterns:
    pattern_rows = comparisons.groupBy(*COMPARISON_FIELDS).count().collect()
    one_hot = [
        [
            [row[field] == level for level in AGREEMENT_LEVELS]
            for field in COMPARISON_FIELDS
        ]
        for row in pattern_rows
    ]
    pair_counts = np.array([row["count"] for row in pattern_rows], dtype=float)
    return AgreementPatterns(
        np.array(one_hot, dtype=float).reshape(
            -1, len(COMPARISON_FIELDS), len(AGREEMENT_LEVELS)
        ),
        pair_counts,
    )


def _read_normalized_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Read and normalise the latest record for each patient. Placeholders and blanks become null."""

    def clean_text(name: str) -> Column:
        return when(~normalize_text(name).isin("", "null"), normalize_text(name))

    normalized_columns = {
        "firstname": clean_text("firstname"),
        "lastname": clean_text("lastname"),
        "dob": known_birth_date("dob").cast("string"),
        "ssn": known_ssn("ssn"),
        "phonenumber": known_phone("phonenumber"),
        "address": clean_text("address"),
        "datasource": datasource(),
    }
    records = read_latest_records(
        spark, source, "patients", *COMPARISON_FIELDS
    ).withColumns(normalized_columns)
    return records.select(
        global_key("patientid").alias("patient_key"), *COMPARISON_FIELDS
    )


def _agreement_level(name: str) -> Column:
    edit_distance = levenshtein(f"{name}_a", f"{name}_b", COMPARISON_FIELDS[name])
    is_missing = isnull(f"{name}_a") | isnull(f"{name}_b")
    level = when(is_missing, "missing").when(
        col(f"{name}_a") == col(f"{name}_b"), "same"
    )
    return level.when(edit_distance > 0, "close").otherwise("different").alias(name)
