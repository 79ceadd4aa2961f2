"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction

import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    expected_passthrough_rows,
    prose,
    with_conflicting_columns,
)
from wardlake.llm import line_dedup
from wardlake.llm.corpus import store
from wardlake.llm.line_dedup import (
    _JaccardFilters,
    remove_similar_lines,
    report_similar_lines,
)


def brute_force_line_dedup(rows, threshold):
    seen_word_sets, result = [], []
    for doc_id, text in sorted(rows):
        lines, removed_lines = text.split("\n") if text is not None else [], []
        for line_number, line in enumerate(lines):
            if words := set(re.findall(r"[^\x20\x09-\x0D]+", line)):
                if any(
                    len(words & other) >= threshold * len(words | other)
                    for other in seen_word_sets
                ):
                    removed_lines.append(line_number)
                seen_word_sets.append(words)
        deduped_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in removed_lines
        )
        result.append(
            (doc_id, len(removed_lines), removed_lines, deduped_text if lines else None)
        )
    return result


def generate_line_variants(rng):
    """Yield lines of varying length, each with variants near the Jaccard similarity threshold."""
    for size in [*range(1, 14), 30, 127, 128, 300, 900]:
        words = [f"w{i}" for i in rng.sample(range(3 * size + 10), size)]
        for _ in range(14):
            sampled_words = rng.sample(words, size - rng.randint(0, size // 6))
            yield " ".join(
                sampled_words
                + [
                    f"x{rng.randrange(200)}"
                    for _ in range(rng.randint(0, size // 6 + 1))
                ]
            )


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)], ids=str
)
def test_removed_lines_match_brute_force(spark, threshold):
    rng = random.Random(1)
    lines = [*generate_line_variants(rng), *["", " \t", "a  b\tc\r", "c b a a"] * 3]
    rng.shuffle(lines)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *("\n".join(lines[start::40]) for start in range(40)),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    report_df = report_similar_lines(
        with_conflicting_columns(create_documents_df(spark, rows)), float(threshold)
    )
    assert_same_rows(report_df, brute_force_line_dedup(rows, threshold))


def test_handles_ties_chained_matches_null_ids_and_duplicate_rows(spark):
    long_text = prose(1, 50_000)
    cases = [
        (1, "a b c d\nrepeated here\nrepeated here", "a b c d\nrepeated here"),
        (1, "a b c d\nrepeated here\nrepeated here", "a b c d\nrepeated here"),
        (2, "a b c d e\n\nA B C D", "\nA B C D"),
        (3, "a b c d e f", ""),
        (3, "another text\na b c", "another text\na b c"),
        (4, long_text, long_text),
        (5, f"{long_text} more\nend", "end"),
        (6, None, None),
        (None, "a b c d\nend", "a b c d\nend"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [row[:2] for row in cases])
    )
    assert_same_rows(
        remove_similar_lines(docs), expected_passthrough_rows(row[::2] for row in cases)
    )


def test_line_probes_only_compatible_size_classes(spark):
    cases = [
        (1, 1, [0]),
        (40, 40, [5]),
        (51, 51, [5]),
        (52, 52, [5, 6]),
        (52, 51, [5]),
        (64, 52, [6]),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "size int, reach int")
    assert_same_rows(
        df.select("*", _JaccardFilters(4, 5).size_classes(df["size"], df["reach"])),
        cases,
    )


def test_lines_at_threshold_match_across_size_classes(spark):
    def make_line(doc_id, size):
        return " ".join(f"w{doc_id}-{i}" for i in range(size))

    size_pairs = [
        (size, size * 5 // 4)[::order]
        for size in [*range(4, 66), 103, 127, 205, 412]
        for order in (1, -1)
    ]
    rows = [
        (doc_id, f"{make_line(doc_id, first)}\n{make_line(doc_id, second)}")
        for doc_id, (first, second) in enumerate(size_pairs)
    ]
    report_df = report_similar_lines(create_documents_df(spark, rows)).select(
        "doc_id", "removed_lines"
    )
    assert_same_rows(report_df, [(doc_id, [1]) for doc_id, _ in rows])


def test_candidate_generation_scans_input_once_and_leaves_nothing_cached(spark):
    sc = spark.sparkContext
    rows_read = sc.accumulator(0)

    def count_read(row):
        rows_read.add(1)
        return row

    rows = [(1, "a b c d\nother words"), (2, "a b c d e\n\nother words"), (3, "end")]
    docs = spark.createDataFrame(
        sc.parallelize(rows, 2).map(count_read), "doc_id long, text string"
    )
    cached_before = set(sc._jsc.getPersistentRDDs())
    report_df = report_similar_lines(docs)
    assert rows_read.value == len(rows)
    assert set(sc._jsc.getPersistentRDDs()) <= cached_before
    assert_same_rows(report_df, brute_force_line_dedup(rows, Fraction(4, 5)))


@pytest.mark.parametrize("broadcast", [True, False])
def test_exact_duplicates_are_excluded_without_rewriting_prefixes(
    spark, monkeypatch, broadcast
):
    stored_dfs = []

    def store_spy(df, options=None):
        stored_dfs.append(store(df, options))
        return stored_dfs[-1]

    monkeypatch.setattr(line_dedup, "store", store_spy)
    if not broadcast:
        monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", 0)
    text = "\n".join(f"w{i} x{i}" for i in range(700))
    mixed_text = "\n".join(f"x{i} w{i}" if i % 3 else f"new{i}" for i in range(700))
    report_df = report_similar_lines(
        create_documents_df(spark, [(2, mixed_text), (1, text), (1, text)])
    )
    duplicate_lines = [i for i in range(700) if i % 3]
    assert_same_rows(
        report_df.select("doc_id", "removed_lines"),
        [(1, []), (1, []), (2, duplicate_lines)],
    )
    assert sum("prefix" in df.columns for df in stored_dfs) == 1
    assert all(df.isEmpty() for df in stored_dfs if "word" in df.columns)
