"""Shard a corpus so that all occurrences of a byte window are co-located in the same shard.

A window's *anchor* is its minimizer: the minimum hash of its n-grams, with n just over half the window length
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical windows have the same anchor and adjacent windows
usually share one, so there is about one anchor per 12 bytes. Text whose anchor occurs in only one document has no
cross-document duplicate and is skipped. The rest goes to a shard keyed by the anchor's first occurrence, which keeps
a duplicated passage contiguous. Hashes are used only for routing: a collision shuffles extra text but never causes
a false match.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, octet_length, struct

from wardlake.llm.batches import (
    from_bytes,
    slice_batches,
    rebatch_by_key,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    mark_run_starts,
)
from wardlake.llm.corpus import store, text_key
from wardlake.operators.joins import lookup

# Bytes of text per shuffle bucket (each handled by one task), and per batch for the map-side combine of equal anchors.
_TEXT_BYTES_PER_BUCKET = 8 << 20
_COMBINED_BYTES = 8 << 20
_HASH_BATCH_SIZE = 1 << 15
# Copies of a document are spread across shards, one shard per block of this many bytes.
_STRETCH_BYTES = 1024
# Caps the run length, and the segment length at twice this value, even if a text is a single repeated byte.
_MAX_RUN_LENGTH = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Within a combined batch, the first run with a given anchor represents the others (its followers). It is marked
# _FIRST_OF_SEVERAL if another document in the batch has the same anchor.
_FIRST, _FIRST_OF_SEVERAL, _FOLLOWER = range(3)
_RUN_DTYPES = {
    "anchor": np.int64,
    "doc_id": np.int64,
    "start": np.int32,
    "windows": np.int16,
    "role": np.int8,
}


def build_shard_segments(docs: DataFrame, window: int) -> DataFrame:
    """Return text segments such that every window shared by two documents is fully contained in one segment.

    ``docs`` must have non-null ``doc_id`` and ``text`` columns. The result has ``shard``, ``doc_id``, ``text_key``,
    ``start`` (a byte offset) and ``piece`` (the segment's bytes).
    """
    buckets = math.ceil(
        (docs.agg(F.sum(octet_length("text"))).first()[0] or 1) / _TEXT_BYTES_PER_BUCKET
    )
    packed_schema = ", ".join(f"{name} binary" for name in _RUN_DTYPES)
    # Sort for determinism, so a retried task combines the same documents and routes each run to the same bucket.
    bucketed_df = docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(_bucket_runs, window, buckets), f"bucket long, {packed_schema}"
    )
    schema = "anchor long, doc_id long, start int, windows short, shard long"
    runs_df = store(
        bucketed_df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_assign_shards_per_bucket, schema)
    )

    assigned_df = runs_df.filter(col("shard").isNotNull())
    followers_df = runs_df.filter(col("shard").isNull()).drop("shard")
    runs_df = assigned_df.unionByName(
        lookup(
            followers_df,
            assigned_df.select("anchor", "shard").distinct(),
            ["anchor"],
            "inner",
        )
    )
    runs_by_doc_df = runs_df.groupBy("doc_id").agg(
        collect_set(struct("start", "windows", "shard")).alias("runs")
    )
    docs_with_runs_df = lookup(
        docs.withColumn("text_key", text_key()),
        store(runs_by_doc_df),
        ["doc_id"],
        "inner",
    )
    return docs_with_runs_df.mapInArrow(
        partial(_extract_segments, window),
        "shard long, doc_id long, text_key long, start long, piece binary",
    )


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, start and length of each run of consecutive windows that share an anchor within a text."""
    ngram_size = window * 9 // 16 + 1
    run_batches = [
        (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    ]
    boundaries = np.unique(np.concatenate([offsets, offsets - window + 1]))
    for start in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
        min_hashes = _hash_ngrams(
            data[start : start + _HASH_BATCH_SIZE + window - 1], ngram_size
        )
        covered = 1
        while step := min(covered, window - ngram_size + 1 - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        is_run_start = mark_run_starts(min_hashes)
        is_run_start[::_MAX_RUN_LENGTH] = True
        is_run_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [start, start + len(is_run_start)]))
            ]
            - start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        run_batches.append(
            (
                min_hashes[run_starts],
                start + run_starts,
                np.diff(run_starts, append=len(is_run_start)),
            )
        )
    anchors, starts, lengths = map(np.concatenate, zip(*run_batches))
    in_bounds = np.flatnonzero(
        starts + window <= offsets[np.searchsorted(offsets, starts, side="right")]
    )
    return anchors[in_bounds].view(np.int64), starts[in_bounds], lengths[in_bounds]


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the ``ngram_size`` bytes starting at each position, reading eight bytes at a time."""
    num_ngrams = len(data) - ngram_size + 1
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=1) & np.uint64(
        (1 << 8 * min(ngram_size, 8)) - 1
    )
    words *= _HASH_MULTIPLIER
    words ^= words >> np.uint64(32)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in (*range(0, ngram_size - 8, 8), max(ngram_size - 8, 0)):
        hashes ^= words[offset : offset + num_ngrams]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _bucket_runs(
    window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's runs into one row per bucket. Followers are spread across buckets to avoid hot-anchor skew."""
    for batch in slice_batches(batches, "text", _COMBINED_BYTES):
        data, offsets = get_bytes_and_offsets(batch["text"])
        anchors, starts, window_counts = find_anchor_runs(data, offsets, window)
        if not len(anchors):
            continue
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        doc_ids = batch["doc_id"].to_numpy()[row_indices]

        order = np.argsort(anchors)
        group_starts = np.flatnonzero(mark_run_starts(anchors[order]))
        first_runs = np.minimum.reduceat(order, group_starts)
        last_runs = np.maximum.reduceat(order, group_starts)
        roles = np.full(len(anchors), _FOLLOWER, np.int8)
        roles[first_runs] = np.where(
            doc_ids[first_runs] == doc_ids[last_runs], _FIRST, _FIRST_OF_SEVERAL
        )

        bucket_hashes = (
            np.where(
                roles == _FOLLOWER, doc_ids + starts // _STRETCH_BYTES, anchors
            ).view(np.uint64)
            * _HASH_MULTIPLIER
        )
        bucket_ids = ((bucket_hashes >> np.uint64(32)) % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        bounds = np.append(
            np.flatnonzero(mark_run_starts(bucket_ids[order])), len(order)
        )
        columns = {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int64)}
        for name, values in zip(
            _RUN_DTYPES,
            (anchors, doc_ids, starts - offsets[row_indices], window_counts, roles),
        ):
            values = values.astype(_RUN_DTYPES[name], copy=False)[order]
            columns[name] = from_bytes(
                values.view(np.uint8), bounds * values.itemsize, pa.binary()
            )
        yield pa.record_batch(columns)


def _assign_shards_per_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        bounds = [
            *np.flatnonzero(mark_run_starts(batch["bucket"].to_numpy())).tolist(),
            len(batch),
        ]
        yield from (
            _assign_shards(batch[start:stop]) for start, stop in pairwise(bounds)
        )


def _assign_shards(bucket: pa.RecordBatch) -> pa.RecordBatch:
    """Assign a shard to runs whose anchor occurs in multiple documents, and pass followers through with a null shard."""
    runs = {
        name: np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
        for name, dtype in _RUN_DTYPES.items()
    }
    roles = runs.pop("role")
    first_runs = np.flatnonzero(roles != _FOLLOWER)
    first_runs = first_runs[np.argsort(runs["anchor"][first_runs])]
    is_group_start = mark_run_starts(runs["anchor"][first_runs])
    shared_runs = first_runs[
        ~(is_group_start & np.roll(is_group_start, -1))
        | (roles[first_runs] == _FIRST_OF_SEVERAL)
    ]

    shared_runs = shared_runs[
        np.lexsort([runs[name][shared_runs] for name in ("start", "doc_id", "anchor")])
    ]
    is_group_start = mark_run_starts(runs["anchor"][shared_runs])
    first_occurrences = shared_runs[is_group_start][np.cumsum(is_group_start) - 1]
    shards = (
        runs["doc_id"][first_occurrences].view(np.uint64) * _HASH_MULTIPLIER
    ).view(np.int64) + runs["start"][first_occurrences] // _STRETCH_BYTES
    follower_runs = np.flatnonzero(roles == _FOLLOWER)
    output_indices = np.concatenate([shared_runs, follower_runs])
    shards = pa.concat_arrays(
        [pa.array(shards), pa.nulls(len(follower_runs), pa.int64())]
    )
    return pa.record_batch(
        {name: values[output_indices] for name, values in runs.items()}
        | {"shard": shards}
    )


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each document's adjacent runs in the same shard and extract the bytes covered by their windows."""
    for batch in slice_batches(batches, "text"):
        data, offsets = get_bytes_and_offsets(batch["text"])
        row_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["runs"])
        )
        starts, window_counts, shards = (
            field.to_numpy().astype(np.int64)
            for field in batch["runs"].flatten().flatten()
        )
        order = np.lexsort((starts, row_indices))
        row_indices, starts, ends, shards = (
            row_indices[order],
            starts[order],
            (starts + window_counts)[order],
            shards[order],
        )
        is_group_start = mark_run_starts(row_indices, shards) | (
            starts != np.roll(ends, 1)
        )
        first_runs = np.flatnonzero(
            is_group_start
            | mark_run_starts(
                (starts - starts[is_group_start][np.cumsum(is_group_start) - 1])
                // _MAX_RUN_LENGTH
            )
        )
        # Clamp to the text length, since runs may come from a longer text with the same doc_id.
        ends = np.minimum(
            np.maximum.reduceat(ends, first_runs) + window - 1,
            np.diff(offsets)[row_indices[first_runs]],
        )
        lengths = ends - starts[first_runs]
        first_runs = first_runs[lengths >= window]
        lengths = lengths[lengths >= window]
        segment_bytes = data[
            concat_ranges(
                offsets[row_indices[first_runs]] + starts[first_runs], lengths
            )
        ]
        yield pa.record_batch(
            {
                "shard": shards[first_runs],
                "doc_id": batch["doc_id"].take(row_indices[first_runs]),
                "text_key": batch["text_key"].take(row_indices[first_runs]),
                "start": starts[first_runs],
                "piece": from_bytes(
                    segment_bytes, lengths_to_offsets(lengths), pa.binary()
                ),
            }
        )
