"""Vectorised word tokenisation of text batches into byte offsets and 64-bit hashes."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from carelens.llm.arrays import (
    GOLDEN_GAMMA,
    expand_ranges,
    flatten_bytes,
    mix64,
    hash_ranges,
    lengths_to_offsets,
)

SPACE = ord(" ")


class Words(NamedTuple):
    """The byte range (`starts`, `ends`) and hash (`names`) of every word in a batch of texts.

    `firsts` holds the index of each text's first word, followed by the total word count.
    """

    starts: np.ndarray
    ends: np.ndarray
    names: np.ndarray
    firsts: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of every sliding window of `width` words within one text."""
        counts = np.maximum(np.diff(self.firsts) - width + 1, 0)
        return expand_ranges(self.firsts[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))


def split_words(texts: pa.Array, hashed: bool = True) -> Words:
    """Split texts on ASCII whitespace without normalising them. If `hashed` is false, all word hashes are zero."""
    data, offsets = flatten_bytes(texts)
    in_word = is_word_byte(data)
    before = np.concatenate([[False], in_word])
    after = np.concatenate([in_word, [False]])
    continues_word = before & after
    continues_word[offsets] = False
    starts = np.flatnonzero(after & ~continues_word)
    ends = np.flatnonzero(before & ~continues_word)
    hashes = (
        hash_ranges(data, starts, ends - starts)
        if hashed
        else np.zeros(len(starts), np.uint64)
    )
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def hash_windows(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of `width` hashes by repeatedly combining pairs of shorter windows."""
    current_width = 1
    hashes = mix64(hashes + np.uint64(seed))
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_width += step
    return hashes


def normalise_texts(texts: pa.Array, categories: str) -> pa.Array:
    """Lower-case texts, and replace each run of characters outside the given Unicode categories with one space."""
    strings = texts.fill_null("").to_pylist()
    offsets = lengths_to_offsets(np.fromiter(map(len, strings), np.int64, len(strings)))
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)

    translation_table = np.full(int(code_points.max(initial=127)) + 1, SPACE, np.uint32)
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points > 127]).tolist(),
    ]:
        if unicodedata.category(chr(code_point))[0] in categories:
            translation_table[code_point] = ord(chr(code_point).lower()[0])
    code_points = translation_table.take(code_points)

    keep_mask = np.append(code_points != SPACE, False)
    keep_mask[1:] |= code_points != SPACE
    keep_mask[offsets] = np.append(code_points, SPACE)[offsets] != SPACE
    joined = code_points[keep_mask[:-1]].tobytes().decode("utf-32-le")
    new_offsets = (
        offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    ).tolist()
    return pa.array(
        [joined[start:end] for start, end in zip(new_offsets, new_offsets[1:])],
        pa.large_string(),
    )
