"""Tests for slicing and rebatching Arrow record batches within a task."""

import pyarrow as pa
import pytest

from wardlake.llm import batches


def test_slice_batches_preserves_whole_texts_and_order():
    batch = pa.record_batch({"text": ["skipped", "aa", "", "bb", "c" * 20, "d"]})[1:]
    slices = [
        part["text"].to_pylist()
        for part in batches.slice_batches([batch], "text", size=4)
    ]
    assert slices == [["aa", "", "bb"], ["c" * 20], ["d"]]


@pytest.mark.parametrize("size", [1, 2, 3, 20])
def test_rebatch_by_key_never_splits_a_group(size):
    keys = [-5, 1, 1, 1, 1, 1, 2, 3, 3]
    input_batches = [
        pa.record_batch({"key": keys[start : start + size]})
        for start in range(0, len(keys), size)
    ]
    rebatched = [
        batch["key"].to_pylist()
        for batch in batches.rebatch_by_key(input_batches, "key")
    ]
    assert sum(rebatched, []) == keys
    assert sum(len(set(batch_keys)) for batch_keys in rebatched) == len(set(keys))


def test_prefetch_is_bounded(monkeypatch):
    monkeypatch.setattr(batches, "_READ_AHEAD_BYTES", 24)
    source = (pa.array([i]) for i in range(10))
    assert next(batches.prefetch_batches(source)).to_pylist() == [0]
    assert next(source).to_pylist() == [3]


def test_split_words_respects_text_boundaries():
    words = batches.split_words(pa.array(["a b", "", "b", " é\ta"]))
    assert words.vocabulary.take(words.ids).to_pylist() == ["a", "b", "b", "é", "a"]
    assert words.counts.tolist() == [2, 0, 1, 2]
