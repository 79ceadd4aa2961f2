"""Suffix array and longest common prefix (LCP) array construction for a shard, by external-memory induced sorting.

A suffix is *S-type* (rising) if it is smaller than the next suffix and *L-type* otherwise; an *LMS* suffix (valley) is
an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an ascending pass induces all L-type
suffixes and a descending pass all S-type suffixes: each suffix popped from a priority queue pushes its left
neighbour, along with its LCP. The LMS suffixes are sorted by applying the same passes recursively to the reduced text
of LMS substring names. See Nong, Zhang and Chan (2009), and Bingmann, Fischer and Osipov, "Inducing Suffix and LCP
Arrays in External Memory" (2013).

All text-sized arrays are stored in a ``SpillWorkspace`` and processed one block at a time.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardlake.llm.batches import lengths_to_offsets, mark_run_starts
from wardlake.llm.spill import BucketQueue, AppendableArray, SpillWorkspace

_COMPARED_BYTES = 32


def build_suffix_array(
    text: np.ndarray, max_lcp: int, workspace: SpillWorkspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of a byte array, and the LCP of each suffix with the previous one in sorted order.

    LCP values are capped at ``max_lcp``, which must be between 1 and 32,766.
    """
    if not len(text):
        return np.zeros(0, np.int64), np.zeros(0, np.int16)
    suffix_array, lcp = _RecursionLevel(text, np.arange(257), workspace).sort(max_lcp)
    return suffix_array, lcp


class _RecursionLevel:
    """The text and suffix classification for one level of the recursion.

    The alphabet is partitioned at ``bucket_edges`` into buckets (``bands``), which serve as queue priorities. A bucket
    is either one symbol with any number of suffixes, or a range of rare symbols with at most one block of suffixes.
    """

    def __init__(
        self, text: np.ndarray, bucket_edges: np.ndarray, workspace: SpillWorkspace
    ):
        self.workspace = workspace
        self.size = len(text)
        self.bands = len(bucket_edges) - 1
        self.wide = np.diff(bucket_edges) > 1
        width = _COMPARED_BYTES // text.itemsize
        padded = workspace.zeros(self.size + width, text.dtype)
        padded[: self.size] = text
        self.text = padded[: self.size]
        self.windows = sliding_window_view(padded, width)

        # A suffix's kind is its bucket, plus the bucket count if S-type. Each position stores its left neighbour's.
        self.left_kind = workspace.zeros(
            self.size + 1, np.min_scalar_type(3 * self.bands)
        )
        self.left_kind[0] = 2 * self.bands
        self.kind_counts = np.zeros(2 * self.bands, np.int64)
        next_is_s_type = False
        for block in reversed(list(workspace.blocks(self.size))):
            symbols = padded[block]
            next_symbols = padded[block.start + 1 : block.stop + 1]
            is_s_type = np.append(symbols < next_symbols, next_is_s_type)
            ties = np.flatnonzero(symbols == next_symbols)
            run_ends = ties[np.diff(ties, append=-1) != 1] + 1
            is_s_type[ties] = is_s_type[
                run_ends[np.searchsorted(run_ends, ties, side="right")]
            ]
            buckets = (
                np.searchsorted(bucket_edges, symbols, side="right") - 1
                if self.wide.any()
                else symbols
            )
            kinds = buckets + is_s_type[:-1] * self.bands
            self.left_kind[block.start + 1 : block.stop + 1] = kinds
            self.kind_counts += np.bincount(kinds, minlength=2 * self.bands)
            next_is_s_type = is_s_type[0]

        lms_positions = AppendableArray(workspace, np.int64)
        self.valley_counts = np.zeros(self.bands, np.int64)
        for block in workspace.blocks(self.size):
            block_lms = block.start + np.flatnonzero(self._is_valley(block))
            lms_positions.append(block_lms)
            self.valley_counts += np.bincount(
                self.left_kind[block_lms + 1] - self.bands, minlength=self.bands
            )
        lms_positions.append(np.array([self.size]))
        self.valleys = lms_positions.values[:-1]
        self.next_valleys = lms_positions.values[1:]

    def sort(self, max_lcp: int = 0) -> list[np.ndarray]:
        """Return the suffix array, plus the LCP array if ``max_lcp`` is set (requires single-symbol buckets)."""
        seeds = [self._sorted_valleys()]
        if max_lcp:
            sorted_lms = seeds[0]
            lcp = self.workspace.zeros(len(self.valleys), np.int16)
            for block in self.workspace.blocks(len(sorted_lms), 1):
                lcp[block] = self.shared(
                    sorted_lms[block.start - 1 : block.stop - 1],
                    sorted_lms[block],
                    max_lcp,
                )
            seeds.append(lcp)
        return self._induce(seeds, max_lcp)

    def _sorted_valleys(self) -> np.ndarray:
        num_lms = len(self.valleys)
        if num_lms < 2:
            return self.valleys
        lms_queue = BucketQueue(self.workspace, self.valley_counts, [np.int64])
        for block in self.workspace.blocks(num_lms):
            buckets = self.left_kind[self.valleys[block] + 1] - self.bands
            order = np.argsort(buckets, kind="stable")
            lms_queue.push(buckets[order], [self.valleys[block][order]])

        # Inducing from unsorted LMS suffixes sorts them by LMS substring (the text up to the next LMS position).
        (suffixes,), lms_by_substring = self._induce(
            lms_queue.fields, 0
        ), AppendableArray(self.workspace, np.int64)
        for block in self.workspace.blocks(self.size):
            lms_by_substring.append(
                np.compress(self._is_valley(suffixes[block]), suffixes[block])
            )
        del suffixes, lms_queue
        sorted_lms = lms_by_substring.values
        reduced_text, bucket_edges = self._name(sorted_lms)
        if bucket_edges[-1] < num_lms:
            (order,) = _RecursionLevel(
                reduced_text, bucket_edges, self.workspace
            ).sort()
            for block in self.workspace.blocks(num_lms):
                sorted_lms[block] = self.valleys[order[block]]
        return sorted_lms

    def _name(self, sorted_lms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the reduced text (the dense rank of each LMS substring, in text order) and its bucket edges."""
        index_lookup = self.workspace.zeros(
            self.size // 2 + 1, np.min_scalar_type(len(sorted_lms))
        )
        for block in self.workspace.blocks(len(sorted_lms)):
            index_lookup[self.valleys[block] >> 1] = np.arange(block.start, block.stop)
        reduced_text = self.workspace.zeros(len(sorted_lms), index_lookup.dtype)
        bucket_edges = [0, 1]
        for block in self.workspace.blocks(len(sorted_lms), 1):
            starts = sorted_lms[block.start - 1 : block.stop]
            lms_indices = index_lookup[starts >> 1].astype(np.int64)
            lengths = self.next_valleys[lms_indices] - starts + 1
            is_new_name = mark_run_starts(lengths, self.text[starts])[1:]
            ties = np.flatnonzero(~is_new_name)
            is_new_name[ties] = (
                self.shared(starts[ties], starts[ties + 1], lengths[ties])
                < lengths[ties]
            )
            ranks = bucket_edges[-2] + np.cumsum(is_new_name)
            reduced_text[lms_indices[1:]] = ranks
            bucket_edges += [ranks[-1], ranks[-1] + 1]
        return reduced_text, np.unique(bucket_edges)

    def _induce(self, seeds: list[np.ndarray], max_lcp: int) -> list[np.ndarray]:
        """Induce the order of all suffixes from the LMS suffixes in ``seeds``."""
        l_type_buffers = [
            AppendableArray(self.workspace, field.dtype) for field in seeds
        ]
        for batch in _InductionPass(
            self, False, seeds, self.valley_counts, max_lcp
        ).run(with_seeds=False):
            for buffer, values in zip(l_type_buffers, batch):
                buffer.append(values)
        outputs = [self.workspace.zeros(self.size + 1, field.dtype) for field in seeds]
        for buffer in l_type_buffers:
            buffer.append(np.zeros(1))
        seeds, offset = _reverse_tuples([buffer.values for buffer in l_type_buffers]), 0
        for batch in _InductionPass(
            self, True, seeds, self.kind_counts[: self.bands], max_lcp
        ).run(with_seeds=True):
            for output, values in zip(outputs, batch):
                output[offset : offset + len(values)] = values
            offset += len(batch[0])
        return _reverse_tuples(outputs)

    def _is_valley(self, positions: np.ndarray | slice) -> np.ndarray:
        return (self.left_kind[positions] < self.bands) & (
            self.left_kind[1:][positions] >= self.bands
        )

    def shared(
        self, left: np.ndarray, right: np.ndarray, max_lcp: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each pair of suffixes by direct symbol comparison, capped at ``max_lcp``."""
        max_lcp = np.minimum(max_lcp, self.size - np.maximum(left, right))
        lcp = np.zeros(len(left), np.int64)
        active_pairs = np.arange(len(left))
        width, depth = self.windows.shape[1], 0
        while len(active_pairs):
            mismatches = (
                self.windows[left[active_pairs] + depth]
                != self.windows[right[active_pairs] + depth]
            )
            first_mismatch = mismatches.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            lcp[active_pairs] = depth + np.where(all_equal, width, first_mismatch)
            depth += width
            active_pairs = active_pairs[all_equal & (depth < max_lcp[active_pairs])]
        return np.minimum(lcp, max_lcp)


def _reverse_tuples(fields: list[np.ndarray]) -> list[np.ndarray]:
    """Reverse tuples that end in an all-zero sentinel, shifting each LCP to the other suffix of its pair."""
    return [fields[0][:-1][::-1], *(lcp[:0:-1] for lcp in fields[1:])]


class _InductionPass:
    """One pass over the buckets that induces all L-type or all S-type suffixes from ``seeds``, given in scan order.

    Each tuple holds a suffix's position and, if ``max_lcp`` is set, its LCP with the previously visited suffix.
    """

    def __init__(
        self,
        level: _RecursionLevel,
        is_s_type: bool,
        seeds: list[np.ndarray],
        seed_counts: np.ndarray,
        max_lcp: int,
    ):
        self.level = level
        self.rising = is_s_type
        self.seeds = seeds
        self.seed_counts = seed_counts
        self.limit = max_lcp
        self.first_kind = level.left_kind.dtype.type(level.bands if is_s_type else 0)
        self.counts = level.kind_counts.reshape(2, -1)[int(is_s_type)]
        self.queue = BucketQueue(
            level.workspace, self.counts, [field.dtype for field in seeds]
        )
        # For each bucket, the minimum LCP seen since the last push into it; -1 before the first push.
        self.least_since = np.full(level.bands, -1, np.int16)
        if not is_s_type:
            last_bucket = level.left_kind[-1:]
            self.queue.push(
                last_bucket, [np.array([level.size - 1]), np.array([0])][: len(seeds)]
            )
            self.least_since[last_bucket] = 0

    def run(self, with_seeds: bool) -> Iterator[list[np.ndarray]]:
        """Yield batches of induced tuples in scan order, merged with the seeds if ``with_seeds`` is set."""
        level = self.level
        buckets = np.flatnonzero(self.counts + self.seed_counts)[
            :: -1 if self.rising else 1
        ]
        offsets = lengths_to_offsets(self.seed_counts[buckets])
        for bucket, start, stop in zip(
            buckets.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()
        ):
            if level.wide[bucket]:
                positions, is_induced = self._settle(bucket, self.seeds[0][start:stop])
                self._push_neighbours([positions], settled=bucket)
                yield [positions if with_seeds else np.compress(is_induced, positions)]
                continue
            last_position = None
            for batch in self.queue.drain(bucket):
                self._push_neighbours(batch)
                last_position = batch[0][-1:]
                yield batch
            for block in level.workspace.blocks(stop, start):
                batch = [field[block].copy() for field in self.seeds]
                if self.limit and last_position is not None and block.start == start:
                    batch[1][:1] = level.shared(last_position, batch[0][:1], self.limit)
                self._push_neighbours(batch)
                if with_seeds:
                    yield batch

    def _push_neighbours(
        self, batch: list[np.ndarray], settled: int | None = None
    ) -> None:
        """Enqueue the left neighbours of this pass's suffix type, skipping the already sorted bucket ``settled``."""
        buckets = self.level.left_kind[batch[0]] - self.first_kind
        matches_type = buckets < self.level.bands
        sources = np.flatnonzero(
            matches_type if settled is None else matches_type & (buckets != settled)
        )
        if not len(sources):
            if self.limit:
                np.minimum(self.least_since, batch[1].min(), out=self.least_since)
            return
        sources = sources[np.argsort(buckets[sources], kind="stable")]
        buckets = buckets[sources]
        lcp_fields = (
            [self._induced_prefixes(batch[1], sources, buckets)] if self.limit else []
        )
        self.queue.push(buckets, [batch[0][sources] - 1, *lcp_fields])

    def _induced_prefixes(
        self, lcp: np.ndarray, sources: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of adjacent induced suffixes in a bucket: one plus the minimum LCP between their sources."""
        lcp = np.append(lcp, np.int16(self.limit))
        run_starts = np.flatnonzero(mark_run_starts(buckets))
        run_ends = np.append(run_starts[1:], len(buckets)) - 1
        range_min = np.minimum.reduceat(lcp, np.append(0, sources + 1))[:-1]
        range_min[run_starts] = np.minimum(
            self.least_since[buckets[run_starts]],
            np.minimum.accumulate(lcp)[sources[run_starts]],
        )
        reverse_cummin = np.minimum.accumulate(lcp[::-1])[::-1]
        np.minimum(self.least_since, reverse_cummin[0], out=self.least_since)
        self.least_since[buckets[run_ends]] = reverse_cummin[sources[run_ends] + 1]
        return np.minimum(range_min + 1, self.limit)

    def _settle(self, bucket: int, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort a multi-symbol bucket, returning its suffix positions and a mask of the induced ones.

        For each symbol, suffixes enqueued by earlier buckets come first, then those induced within this bucket, then
        the seeds. The second group follows the order of its source suffixes, which is resolved by pointer doubling.
        """
        frontiers = [
            np.concatenate(
                [*(positions for (positions,) in self.queue.drain(bucket)), seeds]
            )
        ]
        num_initial = len(frontiers[0])
        num_queued = len(frontiers[0]) - len(seeds)
        sources, num_visited = [np.arange(num_initial)], 0
        while len(frontier := frontiers[-1]):
            in_bucket = np.flatnonzero(
                self.level.left_kind[frontier] == self.first_kind + bucket
            )
            frontiers.append(frontier[in_bucket] - 1)
            sources.append(num_visited + in_bucket)
            num_visited += len(frontier)
        positions = np.concatenate(frontiers)
        sources = np.concatenate(sources)
        tiebreaker = np.arange(num_visited)
        tiebreaker[num_queued:num_initial] += 1
        tiebreaker[num_initial:] = num_queued
        keys = (
            self.level.text[positions].astype(np.int64)
            * (-num_initial - 1 if self.rising else num_initial + 1)
            + tiebreaker
        )
        order = np.argsort(keys)
        ranks = np.empty(num_visited, np.int64)
        is_run_start = mark_run_starts(keys[order])
        while not is_run_start.all():
            ranks[order] = np.cumsum(is_run_start)
            ties = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
            keys = ranks[order[ties]] * (num_visited + 1) + ranks[sources[order[ties]]]
            tie_order = np.argsort(keys)
            order[ties], is_run_start[ties], sources = (
                order[ties[tie_order]],
                mark_run_starts(keys[tie_order]),
                sources[sources],
            )
        return positions[order], (order < num_queued) | (order >= num_initial)
