"""Exact substring deduplication across documents using suffix arrays.

The corpus is sharded so that all occurrences of a window land in the same shard (see ``sharding``). In a shard's
suffix array, these occurrences are adjacent and have a longest common prefix (LCP) of at least the window length.
An occurrence is removed if its group includes one from a document with a smaller id. See Lee et al.,
"Deduplicating Training Data Makes Language Models Better" (2022).
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    length,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    xxhash64,
)

from wardlake.llm.batches import (
    from_bytes,
    slice_batches,
    lengths_to_offsets,
    get_bytes_and_offsets,
    mark_run_starts,
)
from wardlake.llm.corpus import join_results, store, text_or_empty
from wardlake.llm.induced_sorting import build_suffix_array
from wardlake.llm.sharding import build_shard_segments
from wardlake.llm.spill import AppendableArray, SpillWorkspace
from wardlake.operators.joins import lookup
from wardlake.storage.files import Folder
from wardlake.storage.scratch import new_scratch_path

# Small shards are batched into one suffix array, up to roughly this size.
_SORT_BATCH_BYTES = 1 << 20
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, kept binary, spans array<struct<start long, end long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    workspace: SpillWorkspace | None = None,
    shard_bytes: int = 1 << 28,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Each output row has ``doc_id``, the original UTF-8 length ``n_bytes``, the remaining bytes ``kept``, and the
    maximal removed ``spans`` with ``start`` and exclusive ``end``. A span boundary may split a multi-byte character.
    Substrings are matched against the original input, may overlap, and never cross document boundaries.

    Tasks build suffix arrays in ``workspace``, which defaults to the shared scratch directory if it is mounted on
    the executors, and to memory otherwise. Shards larger than ``shard_bytes`` are first re-sharded by window hash.

    Null text is treated as empty, and text is never truncated. Rows with the same id are not deduplicated against
    each other. Rows with a null id are excluded from matching and keep their full text.
    """
    if not 1 <= window < 2**15 - 1:
        raise ValueError("window must be from 1 to 32,766 bytes")
    if workspace is None:
        spill_url = urlsplit(
            Folder(docs.sparkSession, new_scratch_path(docs.sparkSession, "spill")).path
        )
        workspace = SpillWorkspace(
            spill_url.path if spill_url.scheme == "file" else None
        )
    docs = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    segments = build_shard_segments(
        docs.filter(col("doc_id").isNotNull() & (octet_length("text") >= window)),
        window,
    )
    spans = _find_repeated_spans(
        segments.withColumnRenamed("text_key", "holder"), window, workspace, shard_bytes
    )
    spans_by_doc = spans.groupBy("doc_id", col("holder").alias("text_key")).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    joined, result_col = join_results(docs, store(spans_by_doc))
    return joined.select("doc_id", "text", f"{result_col}.spans").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _find_repeated_spans(
    segments: DataFrame, window: int, workspace: SpillWorkspace, shard_bytes: int | None
) -> DataFrame:
    """Return the ``doc_id``, ``holder``, ``start`` and ``end`` of each span to remove.

    ``holder`` identifies the text a segment was extracted from, and offsets are relative to that text. Identical
    segments are indexed once, under the smallest ``doc_id``, and removed entirely from later documents.
    """
    segments = store(
        segments.withColumn(
            "digest", expr("unhex(sha2(binary(shard || ':') || piece, 256))")
        )
    )
    deduped = store(
        segments.groupBy("shard", "digest", "piece").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    matches = _find_shared_spans(deduped, window, workspace, shard_bytes)
    matches = matches.groupBy("digest").agg(
        collect_set(struct("start", "end")).alias("repeats")
    )
    first_seen = deduped.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max(length("piece")).alias("size")
    )
    joined = lookup(
        segments.withColumnRenamed("start", "offset"),
        first_seen.join(matches, "digest", "left"),
        ["digest"],
    )
    full_span = "array(named_struct('start', 0L, 'end', bigint(size)))"
    spans = joined.selectExpr(
        "doc_id",
        "holder",
        "offset",
        f"inline(if(doc_id > first_id, {full_span}, repeats))",
    )
    return spans.selectExpr(
        "doc_id", "holder", "offset + start AS start", "offset + end AS end"
    )


def _find_shared_spans(
    segments: DataFrame, window: int, workspace: SpillWorkspace, shard_bytes: int | None
) -> DataFrame:
    """Return the ``digest``, ``start`` and ``end`` of spans that distinct segments share with earlier documents."""
    if shard_bytes:
        shard_sizes = segments.groupBy("shard").agg(
            F.sum(length("piece")).alias("bytes")
        )
        oversized = store(
            shard_sizes.filter(col("bytes") > shard_bytes).select("shard")
        )
        if not oversized.isEmpty():
            starts = explode(sequence(lit(0), length("piece") - window)).alias("start")
            windows = (
                segments.join(oversized, "shard", "left_semi")
                .repartition("digest")
                .select("*", starts)
            )
            windows = windows.withColumn(
                "piece", substring("piece", col("start") + 1, lit(window))
            )
            windows = windows.withColumns(
                {"holder": col("digest"), "shard": xxhash64("piece")}
            )
            spans = _find_repeated_spans(windows, window, workspace, None).select(
                "holder", "start", "end"
            )
            return _find_shared_spans(
                segments.join(oversized, "shard", "left_anti"), window, workspace, None
            ).union(spans)
    shards = segments.repartition("shard").sortWithinPartitions("shard")
    return shards.mapInArrow(
        partial(_search_shards, window, workspace),
        "digest binary, start long, end long",
    )


def _search_shards(
    window: int, workspace: SpillWorkspace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from segments sorted by shard, buffering whole shards to amortize the suffix sort."""
    buffer = _ShardBuffer(workspace)
    current_shard = None
    for batch in slice_batches(batches, "piece", _SORT_BATCH_BYTES // 4):
        shard_ids = batch["shard"].to_numpy()
        if len(buffer.text) >= _SORT_BATCH_BYTES and shard_ids[-1] != current_shard:
            shard_end = int(np.searchsorted(shard_ids, current_shard, side="right"))
            buffer.add(batch[:shard_end])
            yield from buffer.repeats(window)
            buffer = _ShardBuffer(workspace)
            batch = batch[shard_end:]
        buffer.add(batch)
        current_shard = shard_ids[-1]
    yield from buffer.repeats(window)


class _ShardBuffer:
    """Workspace-backed buffer of concatenated segments, with each segment's end offset, document id and digest."""

    def __init__(self, workspace: SpillWorkspace):
        self.workspace = workspace
        self.text = AppendableArray(workspace, np.uint8)
        self.digests = AppendableArray(workspace, np.uint8)
        self.ends = AppendableArray(workspace, np.int64)
        self.doc_ids = AppendableArray(workspace, np.int64)

    def add(self, batch: pa.RecordBatch) -> None:
        # Terminate each segment with 0xFF, which never occurs in UTF-8. Otherwise a run of one byte could span
        # segments, and induced sorting would process it one position at a time.
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(batch["piece"], b"", b"\xff")
        )
        self.ends.append(len(self.text) + offsets[1:])
        self.text.append(data)
        self.doc_ids.append(batch["doc_id"].to_numpy())
        self.digests.append(get_bytes_and_offsets(batch["digest"])[0])

    def repeats(self, window: int) -> Iterator[pa.RecordBatch]:
        """Yield the spans of each segment covered by windows that also occur in an earlier document."""
        is_duplicate = self._repeated_windows(window)
        ends = self.ends.values
        for block in self.workspace.blocks(len(is_duplicate)):
            starts = block.start + np.flatnonzero(is_duplicate[block])
            segment_ids = np.searchsorted(ends, starts, side="right")
            starts = starts - np.where(segment_ids > 0, ends[segment_ids - 1], 0)
            segment_ids, starts, stops = _merge_spans(
                segment_ids, starts, starts + window
            )
            digests = self.digests.values.reshape(len(ends), -1)[segment_ids]
            digests = from_bytes(
                digests.ravel(),
                np.arange(len(segment_ids) + 1) * digests.shape[1],
                pa.binary(),
            )
            yield pa.record_batch({"digest": digests, "start": starts, "end": stops})

    def _repeated_windows(self, window: int) -> np.ndarray:
        """Return a mask of the positions whose window also occurs in an earlier document."""
        workspace, ends = self.workspace, self.ends.values
        suffix_array, lcp = build_suffix_array(self.text.values, window, workspace)

        def iter_matches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            """Yield the position, document id and group id of each repeated window contained in a single segment."""
            group_offset = 0
            for block in workspace.blocks(len(suffix_array)):
                matches_prev = np.append(
                    lcp[block.start : block.stop + 1] >= window, False
                )[: len(suffix_array[block]) + 1]
                members = np.flatnonzero(matches_prev[:-1] | matches_prev[1:])
                group_ids = group_offset + np.cumsum(~matches_prev[members])
                group_offset += np.count_nonzero(~matches_prev[members])
                positions = suffix_array[block][members]
                segment_ids = np.searchsorted(ends, positions, side="right")
                in_bounds = np.flatnonzero(positions + window < ends[segment_ids])
                yield positions[in_bounds], self.doc_ids.values[
                    segment_ids[in_bounds]
                ], group_ids[in_bounds]

        min_doc_ids = workspace.zeros(len(suffix_array) // 2 + 1, np.int64)
        is_duplicate = workspace.zeros(len(suffix_array), bool)
        min_doc_ids[:] = np.iinfo(np.int64).max
        for _, doc_ids, group_ids in iter_matches():
            np.minimum.at(min_doc_ids, group_ids, doc_ids)
        for positions, doc_ids, group_ids in iter_matches():
            is_duplicate[positions] = min_doc_ids[group_ids] < doc_ids
        return is_duplicate


def _merge_spans(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row, returning them sorted by row id and start."""
    order = np.argsort(row_ids << 32 | starts)
    row_ids = row_ids[order]
    starts = starts[order]
    ends = ends[order]
    prev_max_end = np.roll(np.maximum.accumulate(row_ids << 32 | ends), 1)
    group_starts = np.flatnonzero(
        mark_run_starts(row_ids) | (row_ids << 32 | starts > prev_max_end)
    )
    return (
        row_ids[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        data, offsets = get_bytes_and_offsets(batch["text"])
        row_ids = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["spans"]).fill_null(0)
        )
        row_ids, starts, ends = _merge_spans(
            row_ids, *(field.to_numpy() for field in batch["spans"].flatten().flatten())
        )
        boundaries = (np.column_stack([starts, ends]) + offsets[row_ids, None]).ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(data)),
        )
        span_offsets = np.searchsorted(row_ids, np.arange(len(batch) + 1))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "kept": from_bytes(
                    data[keep_mask],
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                    pa.binary(),
                ),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
            }
        )
