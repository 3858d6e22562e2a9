"""Whole-array helpers for the work inside a task."""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some tens of bytes for each byte of text, and are fastest while they fit the processor's cache.
SLICE_BYTES = 1 << 20

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_VECTORISED_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the SplitMix64 finaliser)."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offset of each text and of the end. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of rows whose sizes add up to at most `limit`, or a single larger row."""
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        stop = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield slice(first, stop)
        first = stop


def row_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of rows that hold at most `max_bytes` of text, or a single longer text."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Batches cut wherever some columns without nulls change, each part with its values of them."""
    for batch in batches:
        columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        for start, length in zip(*runs(*columns)):
            yield tuple(column[start] for column in columns), batch.slice(start, length)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches cut by `row_slices` of their `text` column."""
    for batch in batches:
        for rows in row_slices(batch["text"], max_bytes):
            yield batch[rows]
        release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its task, and would hold the sum of all their peaks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several ranges starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes of the given ranges, in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def positions_to_rows(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The text that each of some ascending positions lies in."""
    return np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(positions, offsets))
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def group_ids(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Number the distinct entries, or rows of a matrix, from 0 as they first appear. Also returns their count."""
    values = np.ascontiguousarray(values)
    width = values.itemsize * int(np.prod(values.shape[1:]))
    kind = pa.int64() if width == 8 else pa.binary(width)
    encoded = pa.Array.from_buffers(
        kind, len(values), [None, pa.py_buffer(values)]
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.intp), len(encoded.dictionary)


def group_minimum(values: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """For each integer, the smallest one in its group."""
    smallest = np.full(count, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(smallest, groups, np.ascontiguousarray(values))
    return smallest[groups]


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit name for each range of bytes, which depends on those bytes alone."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes_at = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    names = mix64(
        lengths.astype(np.uint64) * GOLDEN_GAMMA
        ^ eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    unfinished = np.flatnonzero(lengths > 8)
    for done in range(8, _VECTORISED_BYTES, 8):
        left = lengths[unfinished] - done
        chunk = (
            eight_bytes_at[starts[unfinished] + done]
            & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        )
        names[unfinished] = mix64(names[unfinished] ^ chunk)
        unfinished = unfinished[left > 8]
    for index in unfinished:
        digest = hashlib.blake2b(
            padded[starts[index] : starts[index] + lengths[index]], digest_size=8
        ).digest()
        names[index] = int.from_bytes(digest)
    return names


def make_records(dtype: np.dtype, count: int, /, **fields) -> np.ndarray:
    """A structured array with the given fields filled in and the others zero."""
    records = np.zeros(count, dtype)
    for name, values in fields.items():
        records[name] = values
    return records
