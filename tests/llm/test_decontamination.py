"""Tests for retrieval against exhaustive scoring and for detecting injected leaks. Benchmark items are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    expected_passthrough_rows,
    prose,
    table,
    with_conflicting_columns,
)
from wardlake.llm.decontamination import drop_leaking_documents, find_leaks
from wardlake.llm.wand import BlockMaxIndex


def create_items_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("block_size", [1, 4, 1_000])
@pytest.mark.parametrize("threshold", [1, 150, 400])
def test_block_max_search_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(1)
    impacts = rng.integers(1, 100, (40, 150)) * (
        rng.random((40, 150)) < rng.random((40, 1)) ** 2
    )
    impacts[:, 70] += 1
    query_terms = rng.random((200, 40)) < 0.25
    terms, items = np.nonzero(impacts)
    hits = BlockMaxIndex(terms, items, impacts[terms, items], block_size).search(
        *np.nonzero(query_terms), threshold
    )
    scores = query_terms @ impacts
    assert sorted(hits.tolist()) == [
        [*pair, scores[*pair]] for pair in np.argwhere(scores >= threshold).tolist()
    ]


def test_exact_copy_fully_matches_regardless_of_offset_and_sharding(spark):
    items = [(1, prose(-1, 6)), (2, prose(-2, 64)), (3, prose(-3, 300))]
    rows = [
        (1_000 * item_id + n, f"{prose(n + 9, n)} {text} {prose(8, 70)}")
        for item_id, text in items
        for n in range(140)
    ]
    docs = create_documents_df(spark, rows)
    items_df = create_items_df(
        spark, [*items, items[0], (4, None), (5, ""), (6, prose(8, 4))]
    )
    leaks_df = find_leaks(docs, items_df)
    expected = [
        (1_000 * item_id + n, item_id, 1.0, 1.0, len(text.split()), n)
        for item_id, text in items
        for n in range(140)
    ]
    assert_same_rows(leaks_df.drop("score"), expected)
    assert_same_rows(find_leaks(docs, items_df, shard_words=150), leaks_df)


def test_score_matches_bm25(spark):
    items_df = create_items_df(spark, [(1, "a b c d e"), (2, "a b x y z z z")])
    (leak,) = find_leaks(
        create_documents_df(spark, [(1, "a b c d e")]), items_df
    ).collect()
    saturation = 2.2 / (1 + 1.2 * (0.25 + 0.75 * 4 / 5))
    assert leak.score == pytest.approx(
        saturation * (math.log(1 + 0.5 / 2.5) + 3 * math.log(2)), rel=1e-4
    )


def test_question_and_answer_are_verified_separately(spark):
    question = "which café stands beside the old harbour gate"
    answer = "the one with a green tin roof"
    items_df = table(
        spark,
        [(1, question, answer)],
        item_id=pa.int64(),
        question=pa.string(),
        answer=pa.string(),
    )
    texts = [
        "Q: “WHICH CAFÉ stands\nbeside the old harbour—gate?” Some say: the one, with a green door.",
        f"{question}? Nobody knows.",
        answer,
        " ".join(reversed(f"{question} {answer}".split())),
    ]
    leaks_df = find_leaks(create_documents_df(spark, enumerate(texts)), items_df)
    assert_same_rows(
        leaks_df.select("doc_id", "question_overlap", "answer_overlap"),
        [(0, 1.0, 5 / 7)],
    )


def test_drops_only_contaminated_rows_and_preserves_columns(spark):
    words = prose(-1, 40).split()
    partial_matches = [(-3, " ".join(words[:12])), (-2, " ".join(words[12:24]))]
    clean_rows = [
        *partial_matches,
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(20)),
        (20, prose(20)),
        (None, prose(21)),
    ]
    edited_text = " ".join(
        "changed" if i % 10 == 9 else word for i, word in enumerate(words)
    )
    contaminated_rows = [
        (20, " ".join(words[:13])),
        (None, edited_text),
        (22, f"{prose(22, 400_000)} {prose(-2, 30)}"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, clean_rows + contaminated_rows)
    )
    items_df = create_items_df(spark, [(1, prose(-1, 40)), (None, prose(-2, 30))])
    assert_same_rows(
        drop_leaking_documents(docs, items_df, shard_words=40),
        expected_passthrough_rows(clean_rows),
    )
    assert drop_leaking_documents(docs, items_df.limit(0)).count() == len(
        clean_rows + contaminated_rows
    )
