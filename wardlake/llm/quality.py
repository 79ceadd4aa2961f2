"""Quality filtering using two heuristic rules, followed by gradient-boosted trees over per-document features.

Words are delimited by ASCII whitespace. Scoring takes a single pass over the corpus, with no shuffle.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from wardlake.llm.batches import (
    WHITESPACE_MASK,
    TokenizedTexts,
    make_byte_mask,
    count_bytes,
    make_text_udf,
    get_bytes_and_offsets,
    divide_or_zero,
    split_words,
)
from wardlake.llm.boosting import BoostedTrees, fit_forest
from wardlake.llm.corpus import sample_labelled_documents, text_or_empty

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# Monotonic constraint per feature: -1 if higher values can only lower the score, 1 if only raise it, 0 for none.
FEATURES = {
    "words": 0,
    "word_length": 0,
    "line_length": 0,
    "distinct_words": 0,
    "short_words": 0,
    "digits": 0,
    "finished_lines": 1,
    "symbols": -1,
    "exclamations": -1,
    "capital_words": -1,
    "letterless_words": -1,
    "duplicate_lines": -1,
    "repeated_passages": -1,
    "doubled_words": -1,
    "commonest_word": -1,
}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_ASSESSMENT_SCHEMA = (
    ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    + ", base_failed boolean, kept boolean, quality double"
)
_SYMBOL_MASK = make_byte_mask("#*$%&|<>")
_SENTENCE_END_MASK = make_byte_mask(".!?\"'")
_LETTER_MASK = make_byte_mask(string.ascii_letters) | make_byte_mask(range(0xC0, 0x100))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> BoostedTrees:
    """Train a classifier for ``labels.quality`` (1 is good) on at most ``sample_size`` labelled documents.

    If there are no labels, the model scores every document 0.5, so only the heuristic rules reject documents.
    """
    sample_df = sample_labelled_documents(docs, labels, "quality", sample_size)
    features_udf = make_text_udf(
        lambda texts: pa.array(list(extract_text_features(texts)[1])), "array<double>"
    )
    table = (
        sample_df.select("doc_id", "label", features_udf("text").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
    return fit_forest(features, table["label"].to_numpy(), list(FEATURES.values()))


def assess_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and a ``quality`` score (0 to 1) for each row.

    A text fails the heuristic rules if it has fewer than 10 words, or if over 20% of its words are in repeated
    5-grams. Otherwise it is kept if its score is at least ``threshold``. Null text is treated as empty and fails.
    Texts are never truncated. Rows are scored independently, so ids may be null or duplicated.
    """
    return docs.select(
        "doc_id", _build_assessment_column(model, threshold).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, preserving all input columns."""
    return docs.filter(_build_assessment_column(model, threshold)["kept"])


def extract_text_features(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the ``COUNT_COLUMNS`` values and the ``FEATURES`` matrix, with one row per text."""
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    char_counts = words.total(word_lengths).astype(np.int64)
    symbol_counts = count_bytes(texts, _SYMBOL_MASK)
    line_counts, duplicate_line_counts, terminated_line_counts = _compute_line_stats(
        texts
    )

    vocab_size = max(len(words.vocabulary), 1)
    doc_term_keys, doc_term_ids, term_counts = np.unique(
        words.owner * vocab_size + words.ids, return_inverse=True, return_counts=True
    )
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, doc_term_keys // vocab_size, term_counts)
    repeated_word_counts = words.count(
        _mark_repeated_windows(words, doc_term_ids, term_counts)
    )

    features = {
        "words": words.counts,
        "word_length": divide_or_zero(char_counts, words.counts),
        "line_length": divide_or_zero(words.counts, line_counts),
        "distinct_words": divide_or_zero(
            np.bincount(doc_term_keys // vocab_size, minlength=len(texts)), words.counts
        ),
        "short_words": divide_or_zero(words.total(word_lengths <= 3), words.counts),
        "digits": divide_or_zero(
            count_bytes(texts, make_byte_mask(string.digits)), char_counts
        ),
        "finished_lines": divide_or_zero(terminated_line_counts, line_counts),
        "symbols": divide_or_zero(symbol_counts, words.counts),
        "exclamations": divide_or_zero(
            count_bytes(texts, make_byte_mask("!")), words.counts
        ),
        "capital_words": divide_or_zero(
            words.total(pc.utf8_is_upper(words.vocabulary)), words.counts
        ),
        "letterless_words": divide_or_zero(
            words.total(count_bytes(words.vocabulary, _LETTER_MASK) == 0), words.counts
        ),
        "duplicate_lines": divide_or_zero(duplicate_line_counts, line_counts),
        "repeated_passages": divide_or_zero(repeated_word_counts, words.counts),
        "doubled_words": divide_or_zero(
            words.count(np.flatnonzero(doc_term_ids[1:] == doc_term_ids[:-1])),
            words.counts,
        ),
        "commonest_word": divide_or_zero(max_term_counts, words.counts),
    }
    counts = dict(
        zip(
            COUNT_COLUMNS,
            (
                words.counts,
                char_counts,
                symbol_counts,
                duplicate_line_counts,
                repeated_word_counts,
            ),
        )
    )
    return counts, np.column_stack([features[name] for name in FEATURES])


def _build_assessment_column(model: BoostedTrees, threshold: float) -> Column:
    return make_text_udf(partial(_assess_batch, model, threshold), _ASSESSMENT_SCHEMA)(
        text_or_empty()
    )


def _assess_batch(model: BoostedTrees, threshold: float, texts: pa.Array) -> pa.Array:
    counts, features = extract_text_features(texts)
    word_counts = counts["n_words"]
    base_failed = (word_counts < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * word_counts
    )
    quality = model.probability(features)
    columns = counts | {
        "base_failed": base_failed,
        "kept": ~base_failed & (quality >= threshold),
        "quality": quality,
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _compute_line_stats(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each text's non-blank lines: total, duplicates of an earlier line, and those with terminal punctuation."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_non_blank = (
        count_bytes(lines, WHITESPACE_MASK) < pc.binary_length(lines).to_numpy()
    )
    lines = lines.filter(is_non_blank)
    row_indices = pc.list_parent_indices(lines_per_text).to_numpy()[is_non_blank]
    first_indices = np.unique(
        row_indices * len(lines) + lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )[1]
    data, offsets = get_bytes_and_offsets(pc.ascii_rtrim_whitespace(lines))
    count = partial(np.bincount, minlength=len(texts))
    return (
        count(row_indices),
        count(row_indices) - count(row_indices[first_indices]),
        count(row_indices[_SENTENCE_END_MASK[data[offsets[1:] - 1]]]),
    )


def _mark_repeated_windows(
    words: TokenizedTexts, doc_term_ids: np.ndarray, term_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by a ``REPEAT_WINDOW``-word n-gram that repeats within the same text.

    Candidate n-grams are extended one word at a time and pruned as soon as they become unique.
    """
    remaining_words = np.cumsum(words.counts)[words.owner] - np.arange(
        len(doc_term_ids)
    )
    starts = np.flatnonzero(
        (term_counts[doc_term_ids] > 1) & (remaining_words >= REPEAT_WINDOW)
    )
    ngram_ids = doc_term_ids[starts]
    for offset in range(1, REPEAT_WINDOW):
        extended_keys = ngram_ids * len(term_counts) + doc_term_ids[starts + offset]
        _, ngram_ids, ngram_counts = np.unique(
            extended_keys, return_inverse=True, return_counts=True
        )
        is_repeated = ngram_counts[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(doc_term_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered
