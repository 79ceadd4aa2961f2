"""Detect benchmark items that have leaked into training documents.

Items are stored in a BM25 index over word bigrams. Each passage of each document is used as a query, and block-max
WAND retrieves all items that score above their threshold. Candidates are then verified by the n-gram overlap of
their question and answer with the passage. Matching ignores case, punctuation and whitespace.

The index is sent to the executors in shards of bounded size, so the corpus is never shuffled.
"""

import math
import string
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wardlake.llm.batches import (
    TokenizedTexts,
    make_byte_mask,
    lengths_to_offsets,
    make_text_udf,
    mark_run_starts,
    split_words,
)
from wardlake.llm.corpus import store, text_or_empty
from wardlake.llm.wand import BlockMaxIndex
from wardlake.operators.joins import lookup

K1, B = 1.2, 0.75
# An item's retrieval threshold is the lower of this fraction of its self-score and this many times its mean term score.
RETRIEVED_SHARE, RETRIEVED_TERMS = 0.3, 8
# A word of an item counts as shared if it is part of an n-gram of this size that also occurs in the passage.
NGRAM_SIZE = 5

_IMPACT_THRESHOLD = 1 << 20
_MIN_STRIDE = 64
_SEPARATORS = make_byte_mask(range(0x80)) & ~make_byte_mask(
    string.ascii_letters + string.digits
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "shared_words": pa.int64(),
        "first_word": pa.int64(),
    }
)
_MATCHES_SCHEMA = (
    "array<struct<item_id long, score double, question_overlap double, answer_overlap double,"
    " shared_words long, first_word long>>"
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_overlap: float = 0.5,
    min_words: int = 13,
    shard_words: int = 500_000,
) -> DataFrame:
    """Return one row per document and leaked item, with metrics for the passage that has the largest overlap.

    The columns are ``doc_id``, ``item_id``, the BM25 ``score``, ``question_overlap`` and ``answer_overlap`` from 0
    to 1, ``shared_words``, and ``first_word``, the zero-based position of the first shared word in the document.

    ``items`` has an integer ``item_id``, and either ``question`` and ``answer`` or a single ``text`` whose last third
    is treated as the answer. A retrieved item counts as leaked if both overlaps reach ``min_overlap``, or if at least
    ``min_words`` of its words are shared in total. A missing question or answer has an overlap of 1. The corpus is
    scanned once per index shard of about ``shard_words`` words; the shard size does not affect the result.

    Null texts are treated as empty and never match. Items shorter than five words are inconclusive and are ignored.
    Identical items are deduplicated. Documents are searched independently and without truncation, so ``doc_id`` may
    be null or duplicated.
    """
    leak_dfs = [
        docs.select("doc_id", inline(matches_col))
        for matches_col in _iter_shard_match_columns(
            items, min_overlap, min_words, shard_words
        )
    ]
    return reduce(DataFrame.union, leak_dfs)


def drop_leaking_documents(
    docs: DataFrame,
    items: DataFrame,
    min_overlap: float = 0.5,
    min_words: int = 13,
    shard_words: int = 500_000,
) -> DataFrame:
    """Return the documents for which ``find_leaks`` reports no matches, preserving all columns."""
    for shard, matches_col in enumerate(
        _iter_shard_match_columns(items, min_overlap, min_words, shard_words)
    ):
        docs = (store(docs) if shard else docs).filter(size(matches_col) == 0)
    return docs


def _iter_shard_match_columns(
    items: DataFrame, min_overlap: float, min_words: int, shard_words: int
) -> Iterator[Column]:
    """Yield one column per index shard, holding each document's verified matches in that shard."""
    items = store(_tokenize_items(items))
    num_items, total_words = items.agg(
        count("*"), coalesce(F.sum(size("words")), lit(0))
    ).first()
    num_shards = max(math.ceil(total_words / shard_words), 1)
    indexed_df = store(
        items.join(
            _build_postings(
                items, num_items, max(total_words - num_items, 1) / max(num_items, 1)
            ),
            "item",
        )
    )
    for shard in range(num_shards):
        table = indexed_df.filter(
            pmod(xxhash64("item"), lit(num_shards)) == shard
        ).toArrow()
        strides = np.array(
            [
                _compute_stride(length)
                for length in pc.list_value_length(table["words"]).to_pylist()
            ]
        )
        indexes = [
            _ItemIndex(table.filter(strides == stride), stride)
            for stride in np.unique(strides).tolist()
        ]
        yield make_text_udf(
            partial(_find_matches, indexes, min_overlap, min_words), _MATCHES_SCHEMA
        )(text_or_empty())


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Return distinct items with ``item_id``, ``words``, the ``question_words`` count and a surrogate key, ``item``."""

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        words, normalized_vocab = _tokenize_texts(texts)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(words.counts), normalized_vocab.take(words.ids)
        )

    tokenize_udf = make_text_udf(tokenize_batch, "array<string>")
    if {"question", "answer"} <= set(items.columns):
        tokenized_df = items.select(
            "item_id",
            *(
                tokenize_udf(text_or_empty(name)).alias(name)
                for name in ("question", "answer")
            ),
        )
        words, question_words = concat("question", "answer"), size("question")
    else:
        tokenized_df = items.select(
            "item_id", tokenize_udf(text_or_empty()).alias("text")
        )
        words, question_words = col("text"), floor(size("text") * 2 / 3)
    words_df = tokenized_df.select(
        "item_id", words.alias("words"), question_words.alias("question_words")
    )
    return (
        words_df.filter(size("words") >= NGRAM_SIZE)
        .distinct()
        .withColumn("item", monotonically_increasing_id())
    )


def _build_postings(items: DataFrame, num_items: int, mean_length: float) -> DataFrame:
    """Return each ``item`` with its ``postings``: the first position and BM25 ``weight`` of each of its terms."""
    terms_df = items.selectExpr(
        "item",
        "size(words) - 1 AS length",
        "posexplode(transform(slice(words, 2, size(words)), (word, i) -> words[i] || ' ' || word)) AS (place, term)",
    )
    term_freq_df = terms_df.groupBy("item", "length", "term").agg(
        count("*").alias("uses"), F.min("place").alias("place")
    )
    doc_freq_df = term_freq_df.groupBy("term").agg(count("*").alias("items"))
    idf = log(1 + (num_items - col("items") + 0.5) / (col("items") + 0.5))
    tf_saturation = (
        col("uses")
        * (K1 + 1)
        / (col("uses") + K1 * (1 - B + B * col("length") / mean_length))
    )
    posting = struct("place", (idf * tf_saturation).alias("weight"))
    return (
        lookup(term_freq_df, doc_freq_df, ["term"])
        .groupBy("item")
        .agg(sort_array(collect_list(posting)).alias("postings"))
    )


def _compute_stride(item_length: int) -> int:
    """Return the sliding window stride in words. Passages span two strides, so any copy of the item fits within one."""
    stride = _MIN_STRIDE
    while stride < item_length:
        stride *= 4
    return stride


def _tokenize_texts(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array]:
    """Split texts into alphanumeric runs or single ideographs. Also return the lowercased, NFKD-normalized vocabulary."""
    texts = pc.replace_substring_regex(
        texts, r"[^\x00-\x7f\pL\pN\pM]|([\p{Han}\p{Hiragana}\p{Katakana}])", r" \1 "
    )
    words = split_words(texts, _SEPARATORS)
    vocab = words.vocabulary
    non_ascii_mask = pc.invert(pc.string_is_ascii(vocab))
    vocab = pc.replace_with_mask(
        vocab, non_ascii_mask, pc.utf8_normalize(vocab.filter(non_ascii_mask), "NFKD")
    )
    return words, pc.utf8_lower(vocab)


class _ItemIndex:
    """An inverted index over the items in one shard that have the same passage stride.

    Impacts are BM25 weights normalized by their item's threshold, so a single threshold applies to all items.
    """

    def __init__(self, items: pa.Table, stride: int):
        self.stride = stride
        self.item_ids = items["item_id"].to_pylist()
        self.question_words = items["question_words"].to_pylist()
        lengths = pc.list_value_length(items["words"]).to_numpy()
        words = pc.list_flatten(items["words"]).combine_chunks().dictionary_encode()
        self.vocabulary = words.dictionary
        self._words = words.indices.to_numpy().astype(np.int64)
        self._offsets = lengths_to_offsets(lengths)

        postings = items["postings"].combine_chunks()
        item_indices = pc.list_parent_indices(postings).to_numpy()
        positions, weights = (
            column.to_numpy() for column in postings.flatten().flatten()
        )
        positions = self._offsets[item_indices] + positions
        self._terms, term_ids = np.unique(
            self._pairs(self._words, positions), return_inverse=True
        )
        thresholds = np.bincount(item_indices, weights) * np.minimum(
            RETRIEVED_SHARE, RETRIEVED_TERMS / (lengths - 1)
        )
        self._units = thresholds / _IMPACT_THRESHOLD
        self._index = BlockMaxIndex(
            term_ids,
            item_indices,
            np.ceil(weights / self._units[item_indices]).astype(np.int64),
        )

    def retrieve(
        self, word_ids: np.ndarray, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(passage start, item index, score)`` for each passage and item that reach the item's threshold.

        ``word_ids`` holds each word's id in this index's vocabulary, or -1 if it is out of vocabulary.
        """
        positions = np.flatnonzero(
            (word_ids[:-1] >= 0)
            & (word_ids[1:] >= 0)
            & (words.owner[:-1] == words.owner[1:])
        )
        term_ids = (
            pc.index_in(self._pairs(word_ids, positions), pa.array(self._terms))
            .fill_null(-1)
            .to_numpy()
        )
        positions = positions[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]

        text_starts = lengths_to_offsets(words.counts)[words.owner[positions]]
        stride_starts = positions - (positions - text_starts) % self.stride
        passage_starts = np.concatenate(
            [stride_starts, np.maximum(stride_starts - self.stride, text_starts)]
        )
        query_keys = np.sort(passage_starts * len(self._terms) + np.tile(term_ids, 2))
        hits = self._index.search(
            *np.divmod(query_keys[mark_run_starts(query_keys)], len(self._terms)),
            _IMPACT_THRESHOLD,
        )
        return (
            (start, item, score * self._units[item])
            for start, item, score in sorted(hits.tolist())
        )

    def shared(self, item: int, passage: np.ndarray) -> tuple[np.ndarray, int]:
        """Return a mask of the item's words shared with the passage, and the first match's position in the passage."""
        item_words = self._words[self._offsets[item] : self._offsets[item + 1]]
        ngram_positions = dict(
            reversed(
                [
                    (ngram, position)
                    for position, ngram in enumerate(_iter_ngrams(passage))
                ]
            )
        )
        shared_mask = np.zeros(len(item_words), bool)
        first_position = len(passage)
        for position, ngram in enumerate(_iter_ngrams(item_words)):
            if ngram in ngram_positions:
                shared_mask[position : position + NGRAM_SIZE] = True
                first_position = min(first_position, ngram_positions[ngram])
        return shared_mask, first_position

    def _pairs(self, word_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return word_ids[positions] * len(self.vocabulary) + word_ids[positions + 1]


def _iter_ngrams(words: np.ndarray) -> Iterator[tuple]:
    words = words.tolist()
    return zip(*(words[offset:] for offset in range(NGRAM_SIZE)))


def _find_matches(
    indexes: list[_ItemIndex], min_overlap: float, min_words: int, texts: pa.Array
) -> pa.Array:
    """Return the verified matches for each text. If passages tie on words shared with an item, the first is reported."""
    words, normalized_vocab = _tokenize_texts(texts)
    text_offsets = lengths_to_offsets(words.counts)
    matches = [{} for _ in range(len(texts))]
    for index in indexes:
        word_ids = (
            pc.index_in(normalized_vocab, index.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[words.ids]
        )
        for start, item, score in index.retrieve(word_ids, words):
            text_idx = words.owner[start]
            shared_mask, first_position = index.shared(
                item,
                word_ids[
                    start : min(start + 2 * index.stride, text_offsets[text_idx + 1])
                ],
            )
            part_masks = np.split(shared_mask, [index.question_words[item]])
            question_overlap, answer_overlap = (
                mask.mean() if len(mask) else 1.0 for mask in part_masks
            )
            is_leaked = (
                min(question_overlap, answer_overlap) >= min_overlap
                or shared_mask.sum() >= min_words
            )
            best_match = matches[text_idx].get((index.stride, item))
            if is_leaked and (
                best_match is None or shared_mask.sum() > best_match["shared_words"]
            ):
                values = (
                    index.item_ids[item],
                    score,
                    question_overlap,
                    answer_overlap,
                    shared_mask.sum(),
                    start + first_position - text_offsets[text_idx],
                )
                matches[text_idx][index.stride, item] = dict(
                    zip(_MATCH_ARROW_TYPE.names, values)
                )
    return pa.array(
        [list(text_matches.values()) for text_matches in matches],
        pa.list_(_MATCH_ARROW_TYPE),
    )
