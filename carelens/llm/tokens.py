"""Batch tokenization that caches the token IDs of each distinct word."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from carelens.llm.arrays import (
    binary_array,
    expand_ranges,
    flatten_bytes,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_CACHE_BYTES = 6 << 20
_SEGMENTS_PER_BATCH = 8192

# A word of Latin or Cyrillic letters, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
# A byte-level vocabulary maps whitespace and non-printable bytes to code points starting at U+0100.
_BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate([*range(33), *range(127, 161), 173])
}


def read_tokenizer(path: str | None = None) -> str:
    """Read a `tokenizers` JSON file, defaulting to the byte-level BPE in the TOKENIZER_DIR directory."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def splits_at_words(tokenizer_json: str) -> bool:
    """Return whether this is a plain byte-level tokenizer whose tokens never cross word boundaries."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = [token["content"] for token in config["added_tokens"]]
    data, offsets = flatten_bytes(pa.array(added_tokens, pa.string()))
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and len(_find_word_boundaries(data, offsets)) == len(offsets)
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return text boundaries and the offsets at which the byte-level pre-tokenizer splits regardless of context.

    It always splits at a space or newline after a printable ASCII character or an accented letter, and at a period or
    comma after an ASCII letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_printable = (prev_bytes > ord(" ")) & (prev_bytes <= ord("~"))
    is_printable[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = ((prev_bytes | 0x20) >= ord("a")) & ((prev_bytes | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_printable & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordwiseTokenizer:
    """Caching tokenizer whose IDs match whole-text encoding without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str, by_words: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_words = by_words
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offset, plus the end offset. Nulls are treated as empty."""
        if self._segments.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        data, offsets = flatten_bytes(texts)
        boundaries = (
            _find_word_boundaries(data, offsets)
            if self._by_words
            else np.unique(offsets)
        )
        num_cached = len(self._segments)
        encoded = pa.concat_arrays(
            [self._segments, binary_array(data, boundaries)]
        ).dictionary_encode()
        self._learn(encoded.dictionary)

        segment_idx = encoded.indices.to_numpy()[num_cached:]
        lengths = self._lengths[segment_idx]
        ids = self._ids[
            expand_ranges(lengths_to_offsets(self._lengths)[segment_idx], lengths)
        ]
        return ids, lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)]

    def _forget(self) -> None:
        self._segments, self._lengths, self._ids = (
            pa.array([], pa.binary()),
            np.empty(0, np.int32),
            np.empty(0, "<u4"),
        )

    def _learn(self, segments: pa.Array) -> None:
        """Tokenize and cache new segments. `segments` must start with the ones already cached."""
        lengths, ids = [], []
        for start in range(len(self._segments), len(segments), _SEGMENTS_PER_BATCH):
            for token_ids in self._tokenize(
                segments[start : start + _SEGMENTS_PER_BATCH]
            ):
                lengths.append(len(token_ids))
                ids += token_ids
        self._segments = segments
        self._lengths = np.concatenate([self._lengths, np.array(lengths, np.int32)])
        self._ids = np.concatenate([self._ids, np.array(ids, "<u4")])

    def _tokenize(self, segments: pa.Array) -> list[list[int]]:
        """Tokenize segments, passing plain words directly to the model at a third of the full pipeline's cost."""
        plain_mask = pc.match_substring_regex(
            segments.cast(pa.string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        tokenize_word = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        return [
            (
                [
                    token.id
                    for token in tokenize_word(
                        segment.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                    )
                ]
                if is_plain
                else encode(segment.decode(), add_special_tokens=False).ids
            )
            for segment, is_plain in zip(
                segments.to_numpy(zero_copy_only=False),
                (plain_mask & self._by_words).tolist(),
            )
        ]
