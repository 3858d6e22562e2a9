"""A trie that indexes words by letter-group frequency, used to find words at edit distance 1.

Level k branches on the count of group k. A single edit adds at most one letter and removes at most one, so the paths of
two neighbouring words differ by at most one increment and one decrement. Counts are taken modulo the branching factor,
which preserves this property and distributes even very long words across the trie.

An increment from one word is a decrement from the other. A search therefore only allows a decrement after an increment,
so that each pair of leaves is visited once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelens.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    expand_ranges,
    flatten_bytes,
    group_ids,
    mix64,
    lengths_to_offsets,
)

LEVELS, BRANCHES = 16, 8

# Code points that are equal modulo this number belong to the same group.
_ALPHABET_SIZE = 4096
_LETTERS_PER_BATCH = 1 << 20


def _code_points(words: pa.Array) -> np.ndarray:
    return np.frombuffer(
        flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )


def balance_letter_groups(words: pa.Array) -> np.ndarray:
    """Assign letters to groups, one group per level, balancing the groups by letter frequency in `words`."""
    letter_counts = np.bincount(
        _code_points(words) % _ALPHABET_SIZE, minlength=_ALPHABET_SIZE
    )
    groups = np.arange(_ALPHABET_SIZE) % LEVELS
    loads = np.zeros(LEVELS, np.int64)
    for letter in np.argsort(-letter_counts, kind="stable")[
        : np.count_nonzero(letter_counts)
    ]:
        groups[letter] = loads.argmin()
        loads[groups[letter]] += letter_counts[letter]
    return groups


class EncodedWords:
    """Words encoded as code points, with each word's branch index at every trie level."""

    def __init__(self, words: pa.Array, groups: np.ndarray) -> None:
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.offsets = lengths_to_offsets(self.lengths)
        self.points = _code_points(words)
        word_ids = np.repeat(np.arange(len(words)), self.lengths)
        counts = np.bincount(
            groups[self.points % _ALPHABET_SIZE] * len(words) + word_ids,
            minlength=LEVELS * len(words),
        )
        self.branches = (counts % BRANCHES).astype(np.int8).reshape(LEVELS, len(words))

        char_positions = np.arange(len(word_ids)) - self.offsets[word_ids]
        self._running_hashes = [
            np.cumsum(
                np.insert(
                    mix64(positions.astype(np.uint64) * GOLDEN_GAMMA + self.points),
                    0,
                    0,
                )
            )
            for positions in (char_positions, self.lengths[word_ids] - char_positions)
        ]

    def __len__(self) -> int:
        return len(self.lengths)

    def paths(self) -> np.ndarray:
        """Encode each word's trie path as an integer that sorts the leaves from left to right."""
        return BRANCHES ** np.arange(LEVELS - 1, -1, -1) @ self.branches

    def half_keys(
        self, words: np.ndarray, leaves: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return prefix and suffix hash keys per word. Any neighbour with that leaf and length shares at least one."""
        (prefix_hashes, suffix_hashes), starts, ends = (
            self._running_hashes,
            self.offsets[words],
            self.offsets[words + 1],
        )
        half_hashes = [
            prefix_hashes[starts + lengths // 2] - prefix_hashes[starts],
            suffix_hashes[ends] - suffix_hashes[ends - lengths // 2],
        ]
        return np.stack(half_hashes) + mix64(leaves.astype(np.int64) << 32 | lengths)


def _count_transitions(
    increments: int, decrements: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each allowed delta to the next group count, with the remaining increment and decrement budgets."""
    yield 0, increments, decrements
    if increments:
        yield 1, 0, decrements
    elif decrements:
        yield -1, 0, 0


def find_overlapping_ranges(
    boundaries: np.ndarray, min_paths: np.ndarray, max_paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first overlapping range and the number of overlapping ranges for each interval of paths.

    A leaf on a boundary belongs to the ranges on both sides.
    """
    first = np.searchsorted(boundaries, min_paths, "left")
    return first, np.searchsorted(boundaries, max_paths, "right") - first + 1


def find_reachable_ranges(
    words: EncodedWords, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the top of a range-partitioned trie and pair each word with the ranges its search can reach."""

    def descend(
        level: int, word_ids: np.ndarray, prefixes: np.ndarray, *budget: int
    ) -> Iterator[np.ndarray]:
        num_leaves = BRANCHES ** (LEVELS - level)
        first, count = find_overlapping_ranges(
            boundaries, prefixes * num_leaves, (prefixes + 1) * num_leaves - 1
        )
        done = (count == 1) | (level == LEVELS)
        yield np.repeat(word_ids[done], count[done]) * (
            len(boundaries) + 1
        ) + expand_ranges(first[done], count[done])
        word_ids = word_ids[~done]
        prefixes = prefixes[~done]
        for delta, *remaining in _count_transitions(*budget) if len(word_ids) else ():
            branches = (words.branches[level, word_ids] + delta) % BRANCHES
            yield from descend(
                level + 1, word_ids, prefixes * BRANCHES + branches, *remaining
            )

    all_ids = np.arange(len(words))
    return np.divmod(
        np.unique(np.concatenate([*descend(0, all_ids, np.zeros_like(all_ids), 1, 1)])),
        len(boundaries) + 1,
    )


class FrequencyTrie:
    """A frequency trie containing only the paths to the stored words."""

    def __init__(self, stored: EncodedWords) -> None:
        self._stored, self._children = stored, []
        nodes = np.zeros(len(stored), np.int64)
        num_nodes = 1
        for branches in stored.branches:
            edges = nodes * BRANCHES + branches
            children = np.full(num_nodes * BRANCHES, -1, np.int32)
            nodes, num_nodes = group_ids(edges)
            children[edges] = nodes
            self._children.append(children)
        self._keys = stored.half_keys(np.arange(len(stored)), nodes, stored.lengths)
        self._by_key, self._sorted_keys = np.argsort(self._keys), np.sort(self._keys)

    def near_pairs(
        self, words: EncodedWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield batches of (query indices, stored indices, same-leaf flag) for pairs at edit distance 1.

        Pairs in the same leaf are found in both directions. All other pairs are found in one direction only.
        """

        def descend(
            level: int,
            word_ids: np.ndarray,
            nodes: np.ndarray,
            increments: int,
            decrements: int,
        ) -> Iterator:
            if level == LEVELS:
                for pairs in self._verified(
                    words, word_ids, nodes, longer_by=decrements - increments
                ):
                    yield *pairs, bool(increments)
                return
            branches = words.branches[level].take(word_ids)
            for delta, *remaining in _count_transitions(increments, decrements):
                children = self._children[level].take(
                    nodes * BRANCHES + (branches + delta) % BRANCHES
                )
                if len(active := np.flatnonzero(children >= 0)):
                    yield from descend(
                        level + 1,
                        word_ids.take(active),
                        children.take(active),
                        *remaining,
                    )

        return descend(0, np.arange(len(words)), np.zeros(len(words), np.int32), 1, 1)

    def _verified(
        self,
        words: EncodedWords,
        word_ids: np.ndarray,
        leaves: np.ndarray,
        longer_by: int,
    ) -> Iterator:
        """Yield verified pairs. A leaf may hold many anagrams, so only prefix or suffix matches are fully compared."""
        keys = words.half_keys(word_ids, leaves, words.lengths[word_ids] + longer_by)
        for half, sorted_keys in enumerate(self._sorted_keys):
            first = np.searchsorted(sorted_keys, keys[half])
            hits = np.flatnonzero(sorted_keys.take(first, mode="clip") == keys[half])
            first, counts = (
                first[hits],
                np.searchsorted(sorted_keys, keys[half, hits], "right") - first[hits],
            )
            for batch in bounded_slices(
                counts * (words.lengths[word_ids[hits]] + 1), _LETTERS_PER_BATCH
            ):
                query_idx = np.repeat(hits[batch], counts[batch])
                stored_idx = self._by_key[
                    half, expand_ranges(first[batch], counts[batch])
                ]
                is_new = (keys[0, query_idx] != self._keys[0, stored_idx]) | (half == 0)
                query_idx = word_ids[query_idx[is_new]]
                stored_idx = stored_idx[is_new]
                is_match = _is_one_edit_apart(
                    words, query_idx, self._stored, stored_idx
                )
                yield query_idx[is_match], stored_idx[is_match]


def _is_one_edit_apart(
    left: EncodedWords, left_ids: np.ndarray, right: EncodedWords, right_ids: np.ndarray
) -> np.ndarray:
    """Check that two words differ and their common prefix and suffix cover all but at most one letter of the longer."""
    min_len, max_len = np.sort(
        [left.lengths[left_ids], right.lengths[right_ids]], axis=0
    )
    pair_ids = np.repeat(np.arange(len(left_ids)), min_len)
    steps = expand_ranges(np.zeros_like(min_len), min_len)

    def match_length(
        left_positions: np.ndarray, right_positions: np.ndarray
    ) -> np.ndarray:
        mismatches = np.flatnonzero(
            left.points[left_positions] != right.points[right_positions]
        )
        length = min_len.copy()
        np.minimum.at(length, pair_ids[mismatches], steps[mismatches])
        return length

    prefix_len = match_length(
        left.offsets[left_ids][pair_ids] + steps,
        right.offsets[right_ids][pair_ids] + steps,
    )
    suffix_len = match_length(
        left.offsets[left_ids + 1][pair_ids] - 1 - steps,
        right.offsets[right_ids + 1][pair_ids] - 1 - steps,
    )
    return (
        (prefix_len < max_len)
        & (max_len - min_len <= 1)
        & (prefix_len + suffix_len >= max_len - 1)
    )
