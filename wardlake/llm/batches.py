"""Shared executor-side helpers for processing Arrow text batches as NumPy arrays of bytes and tokens."""

import string
from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Text is processed in slices of this size, so task memory depends on the longest text rather than the input size.
SLICE_BYTES = 2 << 20
_READ_AHEAD_BYTES = 64 << 20


def make_byte_mask(members: str | Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given ASCII characters or byte values."""
    mask = np.zeros(256, bool)
    mask[list(members.encode() if isinstance(members, str) else members)] = True
    return mask


WHITESPACE_MASK = make_byte_mask(string.whitespace)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on slices of texts to get one value per text. Texts must not be null."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in prefetch_batches(batches):
            yield pa.concat_arrays(
                [
                    func(texts[row_slice])
                    for row_slice in _iter_text_slices(texts, SLICE_BYTES)
                ]
            )

    return arrow_udf(apply, return_type)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``size`` bytes in the given string or binary column."""
    return (
        batch[row_slice]
        for batch in prefetch_batches(batches)
        for row_slice in _iter_text_slices(batch[column], size)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key is split across batches. The input must be sorted by the numeric key."""
    pending = []
    for batch in prefetch_batches(batches):
        keys = batch[key].to_numpy()
        if last_key_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.concat_batches(pending)


def prefetch_batches(batches: Iterable) -> Iterator:
    """Yield the batches unchanged, reading ahead from Spark about ``_READ_AHEAD_BYTES`` at a time.

    Input and output share one connection, which can deadlock if its buffers fill in both directions at once.
    """
    buffer, size = deque(), 0
    for batch in batches:
        buffer.append(batch)
        size += batch.nbytes
        if size >= _READ_AHEAD_BYTES:
            size = 0
            while buffer:
                yield buffer.popleft()
    yield from buffer


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's concatenated bytes and start offsets; the last offset is the total length."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of ``get_bytes_and_offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def count_bytes(texts: pa.Array, byte_mask: np.ndarray) -> np.ndarray:
    """Count the bytes in each text that match a mask from ``make_byte_mask``."""
    data, offsets = get_bytes_and_offsets(texts)
    return np.diff(
        np.searchsorted(np.flatnonzero(translate_bytes(byte_mask, data)), offsets)
    )


def translate_bytes(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute ``table[data]`` for a lookup table of 256 one-byte values, several times faster than indexing."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive ranges to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def divide_or_zero(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide counts element-wise, treating a zero denominator as 1 so that 0 / 0 gives 0."""
    return numerator / np.maximum(denominator, 1)


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, in order: ``ids`` indexes ``vocabulary`` and ``owner`` indexes the texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    owner: np.ndarray
    counts: np.ndarray

    def total(self, value_by_id: np.ndarray | pa.Array) -> np.ndarray:
        """Sum token values per text, given one value for each vocabulary entry."""
        return np.bincount(
            self.owner, np.asarray(value_by_id)[self.ids], len(self.counts)
        )

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected tokens per text; ``selection`` is a boolean mask or an array of token positions."""
        return np.bincount(self.owner[selection], minlength=len(self.counts))


def split_words(
    texts: pa.Array, separator_mask: np.ndarray = WHITESPACE_MASK
) -> TokenizedTexts:
    """Tokenize texts into maximal runs of non-separator bytes. Separators must be ASCII."""
    data, offsets = get_bytes_and_offsets(texts)
    in_word = translate_bytes(~separator_mask, data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = from_bytes(
        np.compress(in_word, data), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, offsets))
    text_indexes = np.repeat(np.arange(len(texts)), counts)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        text_indexes,
        counts,
    )


def _iter_text_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Return consecutive row slices of about ``size`` bytes each, without splitting any text."""
    offsets = get_bytes_and_offsets(texts)[1]
    boundaries = [
        *np.flatnonzero(mark_run_starts(offsets[:-1] // size)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])
