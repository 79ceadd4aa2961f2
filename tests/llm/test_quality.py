"""Tests for quality statistics against a reference implementation and for the model against held-out labels."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    expected_passthrough_rows,
    get_executed_plan,
    prose,
    table,
    with_conflicting_columns,
)
from wardlake.llm.corpus import read_table
from wardlake.llm.quality import (
    COUNT_COLUMNS,
    assess_quality,
    fit_quality_model,
    filter_by_quality,
)


def reference_quality_stats(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeated_words,
        len(words) < 10 or 100 * n_repeated_words > 20 * len(words),
    )


def make_low_quality_text(seed):
    return prose(seed).replace(" ", "### ")


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents_df(
        spark,
        [
            *((n, prose(n) if n % 2 else make_low_quality_text(n)) for n in range(60)),
            (60, None),
            (None, "x"),
        ],
    )
    labels = [*((n, n % 2) for n in range(61)), (1, 1), (2, None), (None, 1), (999, 1)]
    return fit_quality_model(
        with_conflicting_columns(docs),
        table(spark, labels, doc_id=pa.int64(), quality=pa.int32()),
    )


def test_statistics_match_reference_implementation(spark, model):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "é<\n", "\n", " \t", "a b a b a "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(200)),
    ]
    rows = [
        *enumerate([*texts, prose(1, 200_000) * 2]),
        (None, "a b c d e"),
        (7, "a b c d e"),
        (7, "a b c d e"),
    ]
    result_df = assess_quality(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    )
    assert_same_rows(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        [(doc_id, *reference_quality_stats(text)) for doc_id, text in rows],
    )


def test_base_rule_thresholds_are_inclusive(spark, model):
    repeated_phrase = f"{prose(1, 5)} {prose(1, 5)} "
    texts = [
        prose(2, 9),
        prose(2, 10),
        repeated_phrase + prose(3, 39),
        repeated_phrase + prose(3, 40),
    ]
    result_df = assess_quality(
        create_documents_df(spark, enumerate(texts)), model, threshold=0
    ).select("doc_id", "kept")
    assert_same_rows(result_df, [(0, False), (1, True), (2, False), (3, True)])


def test_filter_preserves_clean_rows_and_columns_without_shuffle(spark, model):
    clean_rows = [(1, prose(101)), (1, prose(101)), (None, prose(102))]
    docs = table(
        spark,
        [*clean_rows, (1, make_low_quality_text(103)), (2, None), (3, "")],
        doc_id=pa.int64(),
        text=pa.string(),
    )
    filtered_df = filter_by_quality(with_conflicting_columns(docs), model)
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert_same_rows(filtered_df, expected_passthrough_rows(clean_rows))


def test_predictions_agree_with_held_out_labels(spark, samples):
    docs, labels_df = (
        read_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    predictions_df = assess_quality(
        docs,
        fit_quality_model(docs, labels_df.filter("doc_id % 3 > 0"), sample_size=1_500),
    )
    held_out_df = (
        predictions_df.drop("quality")
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .filter("NOT base_failed")
    )
    keep_rate_by_label = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.05
