"""Inverted index with batched block-max WAND search.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). This variant uses a fixed
threshold and returns every item that meets it. Cursor updates are vectorized across all queries.
"""

import numpy as np

from wardlake.llm.batches import mark_run_starts


class BlockMaxIndex:
    """Posting lists with integer impacts and per-list and per-block maximum impacts."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 16,
    ):
        """Build the index. Each (term, item) pair must be unique, and term ids must be contiguous from 0."""
        order = np.lexsort((items, terms))
        terms = terms[order]
        self._items = items[order]
        self._impacts = impacts[order]
        self._span = int(items.max()) + 1
        self._keys = terms * self._span + self._items
        self._starts = np.flatnonzero(mark_run_starts(terms))
        self._ends = np.append(self._starts[1:], len(terms))
        self._list_max = np.maximum.reduceat(self._impacts, self._starts)

        block_starts = np.flatnonzero(
            (np.arange(len(terms)) - self._starts[terms]) % block_size == 0
        )
        last_idx = np.append(block_starts[1:], len(terms)) - 1
        # Extend each list's final block to the maximum item id, so every item maps to a block in every list.
        self._block_last = np.where(
            last_idx + 1 == self._ends[terms[last_idx]],
            self._span - 1,
            self._items[last_idx],
        )
        self._block_keys = terms[last_idx] * self._span + self._block_last
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return (query, item, score) rows for all scores of at least ``threshold``, which must be positive.

        ``queries`` and ``terms`` are parallel arrays of distinct (query, term) pairs. Each pair gets a cursor into
        the term's posting list.
        """
        matches = [np.empty((0, 3), np.int64)]
        cursors = self._starts[terms]
        while len(cursors):
            order = np.argsort(queries * self._span + self._items[cursors])
            queries = queries[order]
            terms = terms[order]
            cursors = cursors[order]
            pivots = self._pivots(queries, terms, cursors, threshold)
            active = np.flatnonzero(pivots < self._span)
            queries = queries[active]
            terms = terms[active]
            cursors = cursors[active]
            pivots = pivots[active]

            is_query_start = mark_run_starts(queries)
            starts = np.flatnonzero(is_query_start)
            query_idx = np.cumsum(is_query_start) - 1
            up_to_pivot = self._items[cursors] <= pivots
            blocks = np.searchsorted(self._block_keys, terms * self._span + pivots)
            is_candidate = (
                np.add.reduceat(self._block_max[blocks] * up_to_pivot, starts)
                >= threshold
            )

            to_score = np.flatnonzero(up_to_pivot & is_candidate[query_idx])
            scores = np.bincount(
                query_idx[to_score],
                self._impact(terms[to_score], pivots[to_score]),
                len(starts),
            )
            results = np.column_stack(
                [queries[starts], pivots[starts], scores.astype(np.int64)]
            )
            matches.append(results[scores >= threshold])

            # If the block-max upper bound is below the threshold, no item can qualify before the next block boundary
            # or another list's cursor, so skip ahead to whichever comes first.
            boundaries = np.where(
                up_to_pivot, self._block_last[blocks] + 1, self._items[cursors]
            )
            targets = np.where(
                is_candidate,
                pivots[starts] + 1,
                np.minimum.reduceat(boundaries, starts),
            )[query_idx]
            cursors[up_to_pivot] = np.searchsorted(
                self._keys, terms[up_to_pivot] * self._span + targets[up_to_pivot]
            )
            active = np.flatnonzero(cursors < self._ends[terms])
            queries = queries[active]
            terms = terms[active]
            cursors = cursors[active]
        return np.concatenate(matches)

    def _pivots(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        cursors: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Return the pivot item of each cursor's query, or one past the maximum item id if there is none.

        The pivot is the first item whose cumulative score upper bound meets the threshold.
        """
        is_query_start = mark_run_starts(queries)
        starts = np.flatnonzero(is_query_start)
        query_idx = np.cumsum(is_query_start) - 1
        upper_bounds = self._list_max[terms]
        cumulative = np.cumsum(upper_bounds)
        meets_threshold = (
            cumulative - (cumulative - upper_bounds)[starts][query_idx] >= threshold
        )
        return np.minimum.reduceat(
            np.where(meets_threshold, self._items[cursors], self._span), starts
        )[query_idx]

    def _impact(self, terms: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return the impact of each (term, item) pair, or 0 if it has no posting."""
        keys = terms * self._span + items
        postings = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[postings] == keys, self._impacts[postings], 0)
