"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    expected_passthrough_rows,
    prose,
    with_conflicting_columns,
)
from wardlake.llm import simhash


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1 if words else 0))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = {fp: {fp} for fp in fingerprints}
    for left in components:
        for right in components:
            if (left ^ right).bit_count() <= 4 and components[left] is not components[
                right
            ]:
                components[left] |= components[right]
                components.update(dict.fromkeys(components[right], components[left]))
    fp_id_pairs = [
        (fp, doc_id)
        for fp, (doc_id, _) in zip(fingerprints, rows)
        if doc_id is not None
    ]
    min_doc_ids = {
        fp: min(
            (doc_id for other_fp, doc_id in fp_id_pairs if other_fp in components[fp]),
            default=None,
        )
        for fp in components
    }
    return [
        (doc_id, fp - (fp >> 63 << 64), min_doc_ids[fp])
        for fp, (doc_id, _) in zip(fingerprints, rows)
    ]


def generate_near_duplicate_chain(seed, count):
    """Yield texts that each differ from the previous one by a word, so distant texts only match transitively."""
    rng = random.Random(seed)
    words = prose(seed, 500).split()
    for step in range(count):
        words[rng.randrange(len(words))] = f"edit{step}"
        yield " ".join(words)


@pytest.mark.parametrize(
    "tile_size, usual_cell",
    [(2048, 64), (4, 1e-4)],
    ids=["whole cells", "split small cells"],
)
def test_groups_match_brute_force(spark, monkeypatch, tile_size, usual_cell):
    monkeypatch.setattr(simhash, "_USUAL_CELL", usual_cell)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_near_duplicate_chain(1, 80),
        *generate_near_duplicate_chain(2, 20),
        *map(prose, range(50)),
        prose(3).upper(),
    ]
    random.Random(1).shuffle(texts)
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (6, prose(4)),
        (None, prose(5)),
        (None, prose(999)),
    ]
    groups_df = simhash.find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows)), tile_size=tile_size
    )
    expected = reference_groups(rows)
    assert (
        len({group_id for _, _, group_id in expected})
        < len({fp for _, fp, _ in expected}) - 50
    )
    assert_same_rows(groups_df, expected)


def test_fingerprint_of_long_text_does_not_overflow_shingle_counts():
    text = "again " * 70_000 + prose(1, 10_000)
    assert simhash.fingerprint(text.encode(), 4) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("fingerprints", [10, 10**7, 10**11])
def test_fingerprints_within_max_distance_share_a_cell_at_any_corpus_size(fingerprints):
    rng = random.Random(1)
    masks = simhash._build_cell_masks(fingerprints, 4)
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_pivot_lower_bound_prunes_distant_pairs():
    left, right = np.random.default_rng(1).integers(0, 2**64, (2, 20_000, 1), np.uint64)
    pivot_distances = [
        np.bitwise_count(side ^ simhash.PIVOTS).astype(int) for side in (left, right)
    ]
    lower_bound = abs(pivot_distances[0] - pivot_distances[1]).max(axis=1)
    distance = np.bitwise_count(left ^ right).ravel()
    assert (lower_bound <= distance).all() and (lower_bound**2 >= distance).all()


def test_dense_cluster_produces_fewer_edges_than_fingerprints():
    cluster = np.unique([1 << i | 1 << j for i in range(60) for j in range(60)])
    edges = simhash._find_spanning_edges(
        np.zeros(len(cluster), np.int64), cluster, 4
    ).to_pydict()
    assert edges == {"high": cluster[1:].tolist(), "low": [1] * (len(cluster) - 1)}


def test_keeps_lowest_id_document_per_group_and_preserves_columns(spark):
    retained_rows = [
        (1, prose(1)),
        (1, prose(1)),
        (2, None),
        (5, prose(2)),
        (None, prose(3)),
    ]
    duplicate_rows = [(3, ""), (4, prose(1).upper()), (5, prose(1)), (None, prose(2))]
    deduped_df = simhash.drop_near_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, retained_rows + duplicate_rows)
        )
    )
    assert_same_rows(deduped_df, expected_passthrough_rows(retained_rows))
