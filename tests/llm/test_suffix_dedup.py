"""Tests for suffix arrays against a naive sort and for passage deduplication against a brute-force window scan."""

import os
import random
import re
import tracemalloc

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from wardlake.llm.induced_sorting import build_suffix_array
from wardlake.llm.sharding import find_anchor_runs
from wardlake.llm.spill import SpillWorkspace
from wardlake.llm.suffix_dedup import remove_repeated_passages


def brute_force_passage_dedup(rows, window):
    rows, min_doc_ids = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_doc_ids.setdefault(data[start : start + window], doc_id)
    for doc_id, data in rows:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_doc_ids[data[start : start + window]] < doc_id
            ):
                duplicate_mask[start : start + window] = b"x" * window
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), deduped_bytes, [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ]


@pytest.mark.parametrize("block", [2, 16, 1 << 16])
def test_suffix_and_lcp_arrays_match_naive_sort(block):
    rng = random.Random(block)
    for alphabet in [b"\0", b"ab", b"\0\1\xff", b"abcdefg"] * 15:
        text = bytes(rng.choices(alphabet, k=rng.randint(0, 50))) * rng.randint(1, 4)
        suffix_array, lcp = build_suffix_array(
            np.frombuffer(text, np.uint8), 40, SpillWorkspace(None, block=block)
        )
        suffixes = sorted(text[start:] for start in range(len(text)))
        assert [text[start:] for start in suffix_array] == suffixes
        assert lcp.tolist() == [
            min(len(os.path.commonprefix(pair)), 40)
            for pair in zip([b"", *suffixes], suffixes)
        ]


def test_large_shard_spills_to_disk_with_bounded_memory(tmp_path):
    text = np.frombuffer((prose(1, 150_000) + prose(1, 50_000)).encode(), np.uint8)
    in_memory = build_suffix_array(text, 50, SpillWorkspace(None))
    tracemalloc.start()
    on_disk = build_suffix_array(
        text, 50, SpillWorkspace(str(tmp_path), array_bytes=4_096, block=4_096)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(text)
    assert all(map(np.array_equal, on_disk, in_memory)) and not any(tmp_path.iterdir())


@pytest.mark.parametrize("window", [1, 7, 50])
def test_each_window_has_one_content_defined_anchor(window):
    data = (prose(1, 4_000) * 3).encode()
    offsets = np.array([0, 0, 30, 30 + window, 40_000, len(data)])
    runs = zip(*find_anchor_runs(np.frombuffer(data, np.uint8), offsets, window))
    anchors = [
        (start + i, anchor) for anchor, start, length in runs for i in range(length)
    ]
    expected_starts = [
        start
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for start in range(doc_start, doc_end - window + 1)
    ]
    assert [start for start, _ in anchors] == expected_starts
    window_anchor_pairs = {
        (data[start : start + window], anchor) for start, anchor in anchors
    }
    assert len(window_anchor_pairs) == len(dict(window_anchor_pairs))


@pytest.mark.parametrize(
    "window, shard_bytes",
    [(50, 1 << 30), (9, 1 << 30), (50, 600)],
    ids=["usual", "short window", "crowded shards"],
)
def test_removed_passages_match_brute_force(spark, tmp_path, window, shard_bytes):
    rng = random.Random(1)
    source = prose(1, 500).replace("e", "é")

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([20, 45, 50, 55, 300])]

    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(sample_excerpt() for _ in range(4)) for _ in range(60)),
        *EDGE_CASE_TEXTS,
        "x" * 49,
        "x" * 50,
    ]
    intra_doc_repeats = [
        (-5, prose(2) * 3),
        (-5, prose(2) * 3),
        (-5, prose(2)[9:]),
        (-4, prose(2)),
        (None, source),
    ]
    rows = [
        *enumerate(texts),
        *intra_doc_repeats,
        (900, prose(3, 12_000)),
        (901, f"new {prose(3, 11_000)}"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result_df = remove_repeated_passages(
        docs, window, SpillWorkspace(str(tmp_path), 1_000, 5_000), shard_bytes
    )
    assert_same_rows(result_df, list(brute_force_passage_dedup(rows, window)))


def test_handles_long_periodic_texts_without_truncation(spark):
    rows = [
        (1, "x" * 3_000_000),
        (2, f"<{'x' * 2_000_000}>"),
        (3, "ab" * 1_000_000),
        (4, "ba" * 1_000_000),
    ]
    result_df = remove_repeated_passages(create_documents_df(spark, rows)).select(
        "doc_id", "spans"
    )
    assert_same_rows(
        result_df, [(1, []), (2, [(1, 2_000_001)]), (3, []), (4, [(0, 2_000_000)])]
    )
