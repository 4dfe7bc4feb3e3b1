"""A BM25 inverted index of benchmark items, searched with block-max WAND (Ding and Suel, 2011).

Scores are normalised by each item's self-score, so one threshold works for items of any length.
Blocks are ranges of item indices shared by all terms. This allows block maxima to be summed for
many passages at once (Dimopoulos, Nepomnyachiy and Suel, 2013), so WAND only visits the live
blocks, whose sum reaches the threshold. No item at or above the threshold is missed.

Common terms occur in nearly every block but have low weights, so their posting lists are never
scanned. Blocks are first pruned using an upper bound on the contribution of common terms, which
are then looked up only for the remaining candidates.
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickloom.llm.batches import (
    changes,
    lengths_to_offsets,
    ranges,
    run_starts,
    slice_by_size,
)
from tickloom.llm.words import KeyIndex

K1 = 1.2
B = 0.75
BLOCK_ITEMS = 4

# An item's most common terms are looked up instead of scanned, up to a cumulative weight of this
# fraction of the threshold. Any value below 1 gives the same results.
COMMON_SHARE = 0.6

# Number of block maxima summed per vectorised step.
BOUND_BUDGET = 1 << 18

# Floating-point tolerance for upper-bound comparisons.
_SLACK = 1e-9


class Postings(NamedTuple):
    """One posting per distinct (term, item), sorted in that order. An item's weights sum to 1."""

    hashes: np.ndarray
    items: np.ndarray
    weights: np.ndarray

    def of_items(self, item_mask: np.ndarray) -> "Postings":
        """Filter postings to the items selected by `item_mask`, without recomputing weights."""
        return Postings(*(column[item_mask[self.items]] for column in self))


def build_weighted_postings(
    word_hashes: np.ndarray, item_indices: np.ndarray, n_items: int
) -> Postings:
    """Build BM25-weighted postings for `n_items` items. `item_indices` maps words to items."""
    vocabulary, terms = np.unique(word_hashes, return_inverse=True)
    posting_keys, term_freq = np.unique(
        terms * n_items + item_indices, return_counts=True
    )
    term, item = np.divmod(posting_keys, n_items)
    doc_freq = np.bincount(term)[term]
    relative_length = (
        np.bincount(item_indices)[item] * n_items / max(len(item_indices), 1)
    )
    saturated_tf = (
        term_freq * (K1 + 1) / (term_freq + K1 * (1 - B + B * relative_length))
    )
    weights = np.log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5)) * saturated_tf
    return Postings(vocabulary[term], item, weights / np.bincount(item, weights)[item])


class ItemIndex:
    """Inverted index for retrieving items that score at least `threshold`, which must be positive.

    A *list* holds the postings of one term within one block.
    """

    def __init__(self, postings: Postings, threshold: float):
        self.items = postings.items
        self.weights = postings.weights
        self.threshold = threshold
        vocabulary, term_ids = np.unique(postings.hashes, return_inverse=True)
        unique_items, dense_item_ids = np.unique(self.items, return_inverse=True)
        self.terms = KeyIndex(vocabulary)

        self.n_blocks = len(unique_items) // BLOCK_ITEMS + 1
        starts = run_starts(term_ids, dense_item_ids // BLOCK_ITEMS)
        self.list_terms = term_ids[starts]
        self.blocks = dense_item_ids[starts] // BLOCK_ITEMS
        self.block_maxima = np.maximum.reduceat(self.weights, starts)
        self.block_postings = np.append(starts, len(term_ids))

        is_low_weight = (
            _cumulative_term_weights(term_ids, dense_item_ids, self.weights)
            <= COMMON_SHARE * threshold
        )
        is_common = np.logical_and.reduceat(is_low_weight, starts)
        self.rare_lists = _PostingListLookup(
            ~is_common, self.list_terms, len(vocabulary)
        )
        self.common_lists = _PostingListLookup(is_common, self.blocks, self.n_blocks)
        common_weights = self.weights * np.repeat(
            is_common, np.diff(self.block_postings)
        )
        common_bounds = np.bincount(
            dense_item_ids, common_weights, self.n_blocks * BLOCK_ITEMS
        )
        self.needed = (
            threshold - _SLACK - common_bounds.reshape(-1, BLOCK_ITEMS).max(axis=1)
        )

    def search(
        self, passages: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield `(passage, item, score)` for every score at or above the threshold.

        Queries are given as parallel arrays of passage ids and term ids.
        """
        pairs = np.sort(passages << 32 | terms)
        pairs = pairs[changes(pairs)]
        passages, terms = pairs >> 32, pairs & 0xFFFFFFFF
        starts = run_starts(passages)
        offsets = np.append(starts, len(terms))
        query_ids = np.cumsum(changes(passages)) - 1
        query_costs = (
            np.add.reduceat(self.rare_lists.sizes[terms], starts) + self.n_blocks
        )

        for chunk in slice_by_size(query_costs, BOUND_BUDGET):
            term_slice = slice(offsets[chunk.start], offsets[chunk.stop])
            cells, list_ids = self._live_lists(
                query_ids[term_slice] - chunk.start, terms[term_slice]
            )
            cell_starts = run_starts(cells)
            for cell, cell_list_ids in zip(
                cells[cell_starts], np.split(list_ids, cell_starts[1:])
            ):
                passage = int(passages[starts[chunk.start + cell // self.n_blocks]])
                for item, score in self._wand(cell_list_ids):
                    yield passage, item, score

    def _live_lists(
        self, query_ids: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the (query, block) cells whose summed block maxima reach the threshold.

        Return parallel arrays of cell ids and posting list ids, sorted by cell.
        """
        cells, list_ids = self.rare_lists.fetch(terms, query_ids * self.n_blocks)
        blocks = self.blocks[list_ids]
        cells += blocks
        is_candidate = (
            np.bincount(cells, self.block_maxima[list_ids])[cells]
            >= self.needed[blocks]
        )
        candidate_cells, cell_indices = np.unique(
            cells[is_candidate], return_inverse=True
        )

        cell_queries, cell_blocks = np.divmod(candidate_cells, self.n_blocks)
        probe_indices, common_list_ids = self.common_lists.fetch(
            cell_blocks, np.arange(len(candidate_cells))
        )
        query_keys = query_ids << 32 | terms
        probe_keys = (
            cell_queries[probe_indices] << 32 | self.list_terms[common_list_ids]
        )
        in_query = (
            query_keys.take(np.searchsorted(query_keys, probe_keys), mode="clip")
            == probe_keys
        )
        cell_indices = np.append(cell_indices, probe_indices[in_query])
        list_ids = np.append(list_ids[is_candidate], common_list_ids[in_query])

        is_live = (
            np.bincount(cell_indices, self.block_maxima[list_ids])
            >= self.threshold - _SLACK
        )
        selected = np.flatnonzero(is_live[cell_indices])
        selected = selected[np.lexsort((list_ids[selected], cell_indices[selected]))]
        return candidate_cells[cell_indices[selected]], list_ids[selected]

    def _wand(self, list_ids: np.ndarray) -> Iterator[tuple[int, float]]:
        """Run WAND on one block, scoring only items whose upper bound reaches the threshold."""
        items = self.items.data
        weights = self.weights.data
        threshold = self.threshold
        cursors = list(
            zip(
                self.block_postings[list_ids].tolist(),
                self.block_postings[list_ids + 1].tolist(),
                self.block_maxima[list_ids].tolist(),
            )
        )
        while cursors:
            cursors.sort(key=lambda cursor: items[cursor[0]])
            upper_bound = _SLACK
            for pos, _, block_max in cursors:
                upper_bound += block_max
                if upper_bound >= threshold:
                    pivot = items[pos]
                    break
            else:
                return
            if items[cursors[0][0]] == pivot:
                score = sum(
                    weights[pos] for pos, _, _ in cursors if items[pos] == pivot
                )
                if score + _SLACK >= threshold:
                    yield pivot, min(score, 1.0)
                pivot += 1
            advanced = (
                (bisect_left(items, pivot, pos, end), end, block_max)
                for pos, end, block_max in cursors
            )
            cursors = [cursor for cursor in advanced if cursor[0] < cursor[1]]


class _PostingListLookup:
    """Ids of the posting lists selected by `list_mask`, indexed by a key in `range(n_keys)`."""

    def __init__(self, list_mask: np.ndarray, keys: np.ndarray, n_keys: int):
        list_ids = np.flatnonzero(list_mask)
        self.lists = list_ids[np.argsort(keys[list_ids], kind="stable")]
        self.sizes = np.bincount(keys[list_ids], minlength=n_keys)
        self.starts = lengths_to_offsets(self.sizes)

    def fetch(
        self, keys: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the key's tag and the list id for every list under `keys`, as parallel arrays."""
        sizes = self.sizes[keys]
        return np.repeat(tags, sizes), self.lists[ranges(self.starts[keys], sizes)]


def _cumulative_term_weights(
    term: np.ndarray, item: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return each posting's cumulative weight within its item, most common term first.

    Item indices must be contiguous and each item's weights must sum to 1, so that the total weight
    before item i is i.
    """
    order = np.lexsort((-np.bincount(term)[term], item))
    totals = np.empty(len(order))
    totals[order] = np.cumsum(weight[order]) - item[order]
    return totals
