"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each row of the table holds a fingerprint's Hamming distances to 64 pivot fingerprints. By the triangle inequality,
the difference between two rows in any column is a lower bound on the distance between their fingerprints. Pairs
whose bound exceeds ``max_distance`` are pruned, and the remaining candidates are verified by exact Hamming distance.

The table is partitioned into cells of fingerprints that match on a combination of bit blocks. Enough combinations
are used that any two fingerprints within ``max_distance`` share a cell, so there are no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, col, count, explode, lit
from xxhash import xxh64_intdigest

from wardlake.llm.batches import rebatch_by_key, make_text_udf, mark_run_starts
from wardlake.llm.corpus import join_results, store, text_key, text_or_empty
from wardlake.operators.graph import connected_components
from wardlake.operators.joins import lookup

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Walsh functions are orthogonal, so fingerprints d bits apart differ by at least sqrt(d) in distance to some pivot.
PIVOTS = np.array(
    [
        sum((row & bit).bit_count() % 2 << bit for bit in range(FINGERPRINT_BITS))
        for row in range(FINGERPRINT_BITS)
    ],
    np.uint64,
)

_USUAL_CELL = 64
_SHINGLE_BATCH_SIZE = 65_535


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` for each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the smallest
    id in the connected component. Fingerprints are deduplicated before the search. Cells with more than ``tile_size``
    distinct fingerprints are split across tasks.

    Texts are never truncated. Null and empty texts have fingerprint 0 and are linked like any other. Rows with a
    duplicate id are each grouped by their own text. Rows with a null id can link other rows but never supply the
    ``component_id``, which is null only if every id in the component is null.
    """
    return _assign_components(docs, shingle_words, max_distance, tile_size).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 2048,
) -> DataFrame:
    """Return the rows whose id is their ``component_id``, with all input columns. Copies of such rows are all kept."""
    groups_df = _assign_components(docs, shingle_words, max_distance, tile_size)
    duplicates_df = groups_df.filter(~col("doc_id").eqNullSafe(col("component_id")))
    return join_results(
        docs, store(duplicates_df.select("doc_id", "text_key").distinct()), "left_anti"
    )[0]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as the bitwise strict majority of its word shingles' XXH64 hashes.

    Repeated shingles count every time. Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer
    than ``shingle_words`` words forms a single shorter shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"shingle_words must be positive and max_distance from 0 to {FINGERPRINT_BITS - 1}"
        )

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    fingerprint_col = make_text_udf(compute_fingerprints, "long")(text_or_empty())
    fingerprints_df = store(
        docs.select(
            "doc_id", text_key().alias("text_key"), fingerprint_col.alias("fingerprint")
        )
    )
    distinct_df = store(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    tiles_df = (
        _assign_tiles(distinct_df, max_distance, tile_size)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    edges_df = tiles_df.mapInArrow(
        partial(_find_tile_edges, max_distance), "high long, low long"
    )
    roots_df = connected_components(edges_df).toDF("fingerprint", "root")
    linked_df = roots_df.union(roots_df.select("root", "root").distinct()).join(
        distinct_df, "fingerprint"
    )
    min_ids_df = linked_df.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    labelled_df = distinct_df.join(
        lookup(linked_df.drop("first_id"), min_ids_df, ["root"]), "fingerprint", "left"
    )
    components_df = labelled_df.select(
        "fingerprint", coalesce("linked_id", "first_id").alias("component_id")
    )
    return lookup(fingerprints_df, components_df, ["fingerprint"])


def _build_cell_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return a bitmask for every combination of all but ``max_distance`` bit blocks.

    The number of blocks grows with the number of fingerprints to keep cells small.
    """
    num_blocks = max_distance + 1
    while num_blocks < FINGERPRINT_BITS and num_fingerprints > _USUAL_CELL * 2 ** (
        FINGERPRINT_BITS * (num_blocks - max_distance) / num_blocks
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(first_bit, FINGERPRINT_BITS, num_blocks))
        for first_bit in range(num_blocks)
    ]
    masks = [
        sum(combination)
        for combination in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(
    distinct_df: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Replicate each ``fingerprint`` to every ``tile`` in which it must be compared.

    A tile is either a whole cell or a pair of salted partitions of an oversized cell.
    """
    masks = _build_cell_masks(distinct_df.count(), max_distance)
    masked_df = distinct_df.select(
        "fingerprint", explode(array(*map(lit, masks))).alias("mask")
    )
    cells_df = masked_df.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS cell"
    )
    oversized_cells_df = (
        cells_df.groupBy("cell")
        .agg(ceil(count("*") / tile_size).alias("parts"))
        .filter("parts > 1")
    )
    cell_parts_df = lookup(cells_df, store(oversized_cells_df), ["cell"]).fillna(
        {"parts": 1}
    )
    salted_df = cell_parts_df.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), parts) AS own",
        "explode(sequence(0, parts - 1)) AS other",
    )
    return salted_df.selectExpr(
        "xxhash64(cell, least(own, other), greatest(own, other)) AS tile", "fingerprint"
    )


def _find_tile_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        yield _find_spanning_edges(
            batch["tile"].to_numpy(), batch["fingerprint"].to_numpy(), max_distance
        )


def _find_spanning_edges(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link each fingerprint to the smallest one in its component within these tiles, with at most one edge per row.

    Each tile is sorted by distance to the first pivot, so a row is only compared with rows that pivot cannot prune.
    """
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    bits = unique_fingerprints.view(np.uint64)
    pivot_distances = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    sort_keys = (
        np.cumsum(mark_run_starts(tiles)) * (2 * FINGERPRINT_BITS + 1)
        + pivot_distances[nodes, 0]
    )
    order = np.argsort(sort_keys)
    sort_keys, nodes = sort_keys[order], nodes[order]
    candidate_ends = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")

    roots = np.arange(len(unique_fingerprints))
    active_rows = np.arange(len(nodes))
    offset = 1
    while len(
        active_rows := active_rows[active_rows + offset < candidate_ends[active_rows]]
    ):
        pairs = np.stack([nodes[active_rows], nodes[active_rows + offset]])
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        pairs = pairs[
            :,
            np.abs(pivot_distances[pairs[0]] - pivot_distances[pairs[1]]).max(axis=1)
            <= max_distance,
        ]
        roots = _union_components(
            roots,
            pairs[:, np.bitwise_count(bits[pairs[0]] ^ bits[pairs[1]]) <= max_distance],
        )
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(unique_fingerprints)))
    return pa.record_batch(
        {
            "high": unique_fingerprints[non_roots],
            "low": unique_fingerprints[roots[non_roots]],
        }
    )


def _union_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Union the components connected by ``pairs`` and return each node's root, the smallest node in its component."""
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
