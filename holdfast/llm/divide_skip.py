"""T-occurrence search over one block of an inverted index.

Based on Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches" (2008). Shingles
that occur in exactly the same documents, such as those from a shared passage, use a single weighted posting list.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from holdfast.llm.batches import lengths_to_run_ids, find_run_boundaries, mix64

# The paper's coefficient for choosing how many posting lists to treat as long.
LONG_LIST_COST = 0.0085

# A posting list (sorted document indices ending in a sentinel) and the number of query shingles that map to it.
type WeightedList = tuple[list[int], int]


class InvertedIndex:
    """Maps shingles to posting lists. Built from the concatenated shingle sets of documents indexed from 0."""

    def __init__(self, shingles: np.ndarray, set_sizes: np.ndarray):
        order = np.argsort(shingles)
        self._postings = lengths_to_run_ids(set_sizes)[order]
        self._end = len(set_sizes)
        self._bounds = find_run_boundaries(shingles[order])
        self._shingles = shingles[order[self._bounds[:-1]]]
        list_hashes = np.add.reduceat(
            mix64(self._postings.astype(np.uint64) + np.uint64(1)), self._bounds[:-1]
        )
        _, first_indices, inverse = np.unique(
            list_hashes, return_index=True, return_inverse=True
        )
        self._list_of = first_indices[inverse]
        self._lists: dict[int, list[int]] = {}

    def of(self, query: np.ndarray) -> list[WeightedList]:
        """Return the weighted posting lists for the query's shingles, longest first."""
        positions = np.searchsorted(self._shingles, query).clip(
            max=len(self._shingles) - 1
        )
        list_ids, weights = np.unique(
            self._list_of[positions[self._shingles[positions] == query]],
            return_counts=True,
        )
        return sorted(
            zip(map(self._list, list_ids.tolist()), weights.tolist()),
            key=lambda entry: -len(entry[0]),
        )

    def _list(self, list_id: int) -> list[int]:
        if list_id not in self._lists:
            postings = self._postings[self._bounds[list_id] : self._bounds[list_id + 1]]
            self._lists[list_id] = [*sorted(postings.tolist()), self._end]
        return self._lists[list_id]


def divide_skip(
    posting_lists: Sequence[WeightedList],
    min_overlap: int,
    required_overlaps: Sequence[int],
    start: int,
    stop: int,
) -> tuple[int, int] | None:
    """Return the first document in ``start:stop`` that meets its required overlap, and that overlap, or None.

    ``min_overlap`` is a lower bound on ``required_overlaps``. The long lists' total weight is below it, so every match
    must appear in enough short lists. The short lists are merged, and the long ones only probed for those candidates.
    """
    if sum(weight for _, weight in posting_lists) < min_overlap:
        return None
    max_long_weight = min(
        min_overlap - 1,
        min_overlap / (LONG_LIST_COST * math.log2(len(posting_lists[0][0])) + 1),
    )
    long_lists, short_lists, long_weight = [], [], 0
    for postings, weight in posting_lists:
        if long_weight + weight <= max_long_weight:
            long_lists.append((postings, weight))
            long_weight += weight
        else:
            short_lists.append((postings, weight))

    for doc_index, short_overlap in merge_skip(
        short_lists, min_overlap - long_weight, start, stop
    ):
        upper_bound = short_overlap + long_weight
        threshold = required_overlaps[doc_index]
        for postings, weight in reversed(long_lists):
            if upper_bound < threshold:
                break
            if postings[bisect_left(postings, doc_index)] != doc_index:
                upper_bound -= weight
        if upper_bound >= threshold:
            return doc_index, upper_bound
    return None


def merge_skip(
    posting_lists: Sequence[WeightedList], min_overlap: int, start: int, stop: int
) -> Iterator[tuple[int, int]]:
    """Yield, in order, each document in ``start:stop`` and its total list weight, if at least ``min_overlap``."""
    heap = [
        (postings[bisect_left(postings, start)], list_index)
        for list_index, (postings, _) in enumerate(posting_lists)
    ]
    heapify(heap)
    while heap and heap[0][0] < stop:
        doc_index = heap[0][0]
        total_weight = 0
        popped = []
        while heap and heap[0][0] == doc_index:
            popped.append(heappop(heap)[1])
            total_weight += posting_lists[popped[-1]][1]
        if total_weight >= min_overlap:
            yield doc_index, total_weight
            next_doc_index = doc_index + 1
        else:
            # Lists whose total weight is below the threshold cannot match before the next list's document, so skip ahead.
            while heap and total_weight + posting_lists[heap[0][1]][1] < min_overlap:
                popped.append(heappop(heap)[1])
                total_weight += posting_lists[popped[-1]][1]
            if not heap:
                return
            next_doc_index = heap[0][0]
        for list_index in popped:
            postings = posting_lists[list_index][0]
            heappush(
                heap, (postings[bisect_left(postings, next_doc_index)], list_index)
            )
