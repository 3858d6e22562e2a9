"""Batched top-k retrieval within one index segment, using range-maximum queries over posting lists.

The sum of each term's maximum impact in an interval is an upper bound on the score of any document in it, and a sparse
table gives each maximum in two lookups. Intervals are prioritised by this bound. The best are split at a pivot, the
highest-impact document, which is scored during the split. An interval is pruned as soon as it cannot beat the query's
current k-th result.
"""

from typing import NamedTuple

import numpy as np

from carelens.llm.arrays import expand_ranges, lengths_to_offsets, runs

# Bit width of the position that identifies a document within its segment.
POSITION_BITS = 16

_POSITION_MASK = (1 << POSITION_BITS) - 1
# Break impact ties by scrambled position, so that a run of duplicates is split in its interior rather than at its end.
_SCRAMBLE = 40503
_UNSCRAMBLE = pow(_SCRAMBLE, -1, 1 << POSITION_BITS)


class PostingLists:
    """Concatenated posting lists, longest first, each with ascending document positions, impacts and a sparse table.

    Level j of a table holds the maximum of each window of 2**j postings. A list only has the levels that fit its length.
    """

    def __init__(
        self, lengths: np.ndarray, places: np.ndarray, impacts: np.ndarray
    ) -> None:
        self.offsets = lengths_to_offsets(lengths)
        self._impacts = impacts
        self._addresses = (
            np.repeat(np.arange(len(lengths)), lengths) << POSITION_BITS | places
        )
        spans = 1 << np.arange(int(lengths.max(initial=1)).bit_length())
        self._levels = lengths_to_offsets(
            self.offsets[np.searchsorted(-lengths, -spans, "right")] - spans + 1
        )
        self._table = np.empty(self._levels[-1], np.int64)
        self._table[: len(places)] = (
            impacts << POSITION_BITS | self._addresses * _SCRAMBLE & _POSITION_MASK
        )
        for half_span, prev_start, start, end in zip(
            spans, self._levels, self._levels[1:], self._levels[2:]
        ):
            halves = (
                self._table[offset : offset + end - start]
                for offset in (prev_start, prev_start + half_span)
            )
            np.maximum(*halves, out=self._table[start:end])

    def peaks(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the maximum impact of each non-empty posting range, with its scrambled position in the low bits."""
        levels = np.frexp(ends - starts)[1] - 1
        offsets = self._levels.take(levels)
        return np.maximum(
            self._table.take(offsets + starts),
            self._table.take(offsets + ends - (1 << levels)),
        )

    def locate(
        self, starts: np.ndarray, places: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up each document position in the posting list that contains the corresponding start offset.

        Return the end of the postings before it, the start of those after it, and its impact (0 if absent).
        """
        targets = self._addresses.take(starts) & ~_POSITION_MASK | places
        indices = np.searchsorted(self._addresses, targets)
        is_present = self._addresses.take(indices, mode="clip") == targets
        return (
            indices,
            indices + is_present,
            self._impacts.take(indices, mode="clip") * is_present,
        )


class Hits(NamedTuple):
    queries: np.ndarray
    places: np.ndarray
    scores: np.ndarray


class _Intervals(NamedTuple):
    """Intervals of document positions. Each has `sizes` posting ranges, one per query term that occurs in it."""

    queries: np.ndarray
    firsts: np.ndarray
    bounds: np.ndarray
    summits: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls,
        postings: PostingLists,
        queries,
        first_positions,
        interval_ids,
        starts,
        ends,
    ) -> "_Intervals":
        """Build intervals and their score bounds from posting ranges, dropping those whose ranges are all empty."""
        non_empty = np.flatnonzero(ends > starts)
        interval_ids = interval_ids.take(non_empty)
        starts = starts.take(non_empty)
        ends = ends.take(non_empty)
        (run_starts, sizes), maxima = runs(interval_ids), postings.peaks(starts, ends)
        pivots = (
            np.maximum.reduceat(maxima, run_starts) & _POSITION_MASK
        ) * _UNSCRAMBLE & _POSITION_MASK
        bounds = np.add.reduceat(maxima >> POSITION_BITS, run_starts)
        non_empty_ids = interval_ids[run_starts]
        return cls(
            queries[non_empty_ids],
            first_positions[non_empty_ids],
            bounds,
            pivots,
            sizes,
            starts,
            ends,
        )

    def take(self, indices: np.ndarray) -> "_Intervals":
        ranges = expand_ranges(
            lengths_to_offsets(self.sizes)[indices], self.sizes[indices]
        )
        return _Intervals(
            *[column[indices] for column in self[:-2]],
            self.starts.take(ranges),
            self.ends.take(ranges),
        )

    def split(self, postings: PostingLists) -> tuple[Hits, "_Intervals", "_Intervals"]:
        """Split each interval at its pivot, returning the scored pivots and the left and right subintervals."""
        interval_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        left_ends, right_starts, impacts = postings.locate(
            self.starts, self.summits.take(interval_ids)
        )
        return (
            Hits(
                self.queries,
                self.summits,
                np.add.reduceat(impacts, lengths_to_offsets(self.sizes)[:-1]),
            ),
            _Intervals.of(
                postings,
                self.queries,
                self.firsts,
                interval_ids,
                self.starts,
                left_ends,
            ),
            _Intervals.of(
                postings,
                self.queries,
                self.summits + 1,
                interval_ids,
                right_starts,
                self.ends,
            ),
        )


def _rank_hits(
    queries: np.ndarray, scores: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order (query, descending score, position) and each sorted row's per-query rank and row count."""
    order = np.lexsort((places.astype(np.uint16), -scores, queries))
    run_starts, counts = runs(queries[order])
    return (
        order,
        np.arange(len(order)) - np.repeat(run_starts, counts),
        np.repeat(counts, counts),
    )


def search_top_k(
    postings: PostingLists,
    queries: np.ndarray,
    terms: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> tuple[Hits, int]:
    """Return each query's top `k` documents that meet its minimum score, and the total number of documents scored.

    `queries` must be ascending, and `terms` gives the posting list for each of its entries. Ties go to the lower
    position. Each iteration splits the better half of every query's pending intervals, so that the work is vectorised
    across queries.
    """
    top_hits, num_scored = Hits(*np.empty((3, 0), np.int64)), 0
    kth_scores = min_scores.copy()
    kth_positions = np.full(len(min_scores), 1 << POSITION_BITS)
    all_queries = np.arange(len(min_scores))
    full_ranges = (postings.offsets[terms], postings.offsets[terms + 1])
    pending = _Intervals.of(
        postings, all_queries, np.zeros_like(all_queries), queries, *full_ranges
    )

    def find_competitive(
        query_ids: np.ndarray, scores: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        return np.flatnonzero(
            scores + (places < kth_positions[query_ids]) > kth_scores[query_ids]
        )

    while len(
        active := find_competitive(pending.queries, pending.bounds, pending.firsts)
    ):
        order, ranks, counts = _rank_hits(
            pending.queries[active], pending.bounds[active], pending.firsts[active]
        )
        should_split = 2 * ranks < counts
        hits, *subintervals = pending.take(active[order[should_split]]).split(postings)
        pending = _Intervals(
            *map(
                np.concatenate,
                zip(pending.take(active[order[~should_split]]), *subintervals),
            )
        )

        competitive, num_scored = find_competitive(
            hits.queries, hits.scores, hits.places
        ), num_scored + len(hits.places)
        top_hits = Hits(
            *[
                np.concatenate([old, new[competitive]])
                for old, new in zip(top_hits, hits)
            ]
        )
        order, ranks, _ = _rank_hits(top_hits.queries, top_hits.scores, top_hits.places)
        kth = order[ranks == k - 1]
        kth_scores[top_hits.queries[kth]], kth_positions[top_hits.queries[kth]] = (
            top_hits.scores[kth],
            top_hits.places[kth],
        )
        top_hits = Hits(*[column[order[ranks < k]] for column in top_hits])
    return top_hits, num_scored
