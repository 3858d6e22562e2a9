"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Most shingles occur in only one document. They add to its total weight but cannot match, so a vector stores only shared
shingles. To count frequencies, a task pre-aggregates a block of documents and shuffles one record per distinct shingle
to that shingle's shard. The totals are shuffled back to the block's *home* shard, which also receives the block's other
records and builds its vectors. This limits skew: a shingle's shard receives it once per block, however common it is.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from carelens.llm.arrays import (
    flatten_bytes,
    group_ids,
    make_records,
    mix64,
    hash_ranges,
    lengths_to_offsets,
    is_run_start,
    split_batches_by_size,
)
from carelens.llm.corpus import sort_partitions
from carelens.llm.packets import PACKET_SCHEMA, ShuffleChannel, ShardingConfig
from carelens.llm.words import normalise_texts, split_words, hash_windows
from carelens.sources.storage import materialize, staged

_SHINGLE = np.dtype(
    [
        ("name", "u8"),
        ("row_key", "i8"),
        ("documents", "u8"),
        ("count", "u4"),
        ("home", "u4"),
    ]
)
# Reserved `name` value for the record that holds a document's total shingle count.
_DOCUMENT_TOTAL_SENTINEL = 0
_LETTERS_MARKS_AND_DIGITS = "LMN"
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class WeightingConfig:
    """TF-IDF settings. A shingle's weight is its term frequency times `(1 + ln((1 + N) / (1 + df))) ** idf_power`.

    The default power is below 1 because duplicates inflate the document frequency of their own shingles. At a power of
    1, the more often a text is duplicated, the more each copy's few edits would outweigh the shared content.
    """

    words: int = 5
    idf_power: float = 0.5

    def idf(self, doc_freq: np.ndarray | int, corpus_size: int) -> np.ndarray:
        return (1 + np.log((1 + corpus_size) / (1 + doc_freq))) ** self.idf_power


class ShingleVectors(NamedTuple):
    """Sparse vectors of shared shingles in CSR layout, with each document's total weight and shingle count."""

    row_keys: np.ndarray
    totals: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every shingle, ignoring case and punctuation.

    A text with at least one word but fewer than `width` is a single shingle.
    """
    normalised = normalise_texts(texts, _LETTERS_MARKS_AND_DIGITS)
    words = split_words(normalised)
    starts, rows = words.windows(width)
    short_rows = np.flatnonzero(
        (np.diff(words.firsts) > 0) & (np.diff(words.firsts) < width)
    )
    short_starts = words.starts[words.firsts[short_rows]]
    short_ends = words.ends[words.firsts[short_rows + 1] - 1]
    hashes = [
        hash_windows(words.names, width)[starts],
        hash_ranges(
            flatten_bytes(normalised)[0], short_starts, short_ends - short_starts
        ),
    ]
    return np.maximum(
        np.concatenate(hashes), _DOCUMENT_TOTAL_SENTINEL + 1
    ), np.concatenate([rows, short_rows])


def _first_index_per_group(groups: np.ndarray) -> np.ndarray:
    return np.flatnonzero(is_run_start(np.maximum.accumulate(groups)))


def _count_in_documents(texts: pa.RecordBatch, width: int) -> np.ndarray:
    hashes, rows = hash_shingles(texts["text"], width)
    groups, _ = group_ids(hashes + rows.astype(np.uint64))
    first_indices = _first_index_per_group(groups)
    row_keys = texts["row_key"].to_numpy()
    return make_records(
        _SHINGLE,
        len(first_indices) + len(texts),
        name=np.concatenate(
            [
                hashes[first_indices],
                np.full(len(texts), _DOCUMENT_TOTAL_SENTINEL, np.uint64),
            ]
        ),
        row_key=np.concatenate([row_keys[rows[first_indices]], row_keys]),
        count=np.concatenate(
            [np.bincount(groups), np.bincount(rows, minlength=len(texts))]
        ),
    )


def _count_in_block(block: np.ndarray) -> None:
    groups, _ = group_ids(block["name"])
    block["documents"][_first_index_per_group(groups)] = np.bincount(groups)
    block["documents"][block["name"] == _DOCUMENT_TOTAL_SENTINEL] = 0
    block["home"] = mix64(block["row_key"][:1]) >> 32


def _count_in_corpus(shard: np.ndarray) -> np.ndarray:
    groups, _ = group_ids(shard["name"])
    shard["documents"] = np.bincount(groups, shard["documents"])[groups]
    return shard.compress(shard["documents"] != 1)


def _build_vectors(
    shard: np.ndarray, weighting: WeightingConfig, corpus_size: int, min_shared: float
) -> ShingleVectors:
    groups, group_count = group_ids(shard["name"])
    doc_freqs = np.zeros(group_count, np.uint64)
    np.maximum.at(doc_freqs, groups, shard["documents"].copy())
    is_shingle = shard["name"] != _DOCUMENT_TOTAL_SENTINEL
    weights = (
        shard["count"] * is_shingle * weighting.idf(doc_freqs, corpus_size)[groups]
    ).astype(np.float32)

    rows, _ = group_ids(shard["row_key"])
    shingle_counts = np.bincount(rows, shard["count"] * ~is_shingle)
    shared_weights = np.bincount(rows, weights)
    total_weights = shared_weights + (
        shingle_counts - np.bincount(rows, shard["count"] * is_shingle)
    ) * weighting.idf(1, corpus_size)
    is_candidate = (shared_weights > 0) & (shared_weights >= min_shared * total_weights)

    entries = np.flatnonzero(is_candidate[rows] & is_shingle)
    entries = entries[np.lexsort([shard["name"][entries], rows[entries]])]
    offsets = lengths_to_offsets(
        np.bincount(rows[entries], minlength=len(shingle_counts))[is_candidate]
    )
    row_keys = shard["row_key"][_first_index_per_group(rows)]
    return ShingleVectors(
        row_keys[is_candidate],
        total_weights[is_candidate],
        shingle_counts[is_candidate],
        offsets,
        shard["name"][entries],
        weights[entries],
    )


@staged
def map_vectors(
    texts: DataFrame,
    describe: Callable[[ShingleVectors], pa.RecordBatch],
    schema: str,
    min_shared: float,
    weighting: WeightingConfig,
    sharding: ShardingConfig,
) -> DataFrame:
    """Apply `describe` to the vectors of texts that share at least `min_shared` of their weight with other texts."""
    corpus_size, text_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    estimated_records = (text_bytes or 0) // _BYTES_PER_WORD

    def get_shard_keys(records: np.ndarray) -> np.ndarray:
        return np.where(
            records["documents"] > 0, records["name"], mix64(records["row_key"])
        )

    shingle_channel = ShuffleChannel(
        _SHINGLE, get_shard_keys, estimated_records, sharding
    )
    # A home shard receives whole blocks, so allocate enough shards that few receive more than one.
    home_channel = ShuffleChannel(
        _SHINGLE,
        lambda records: records["home"].astype(np.uint64) << 32,
        3 * estimated_records,
        sharding,
    )

    def send_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in shingle_channel.blocks(
            _count_in_documents(batch, weighting.words)
            for batch in split_batches_by_size(batches)
        ):
            _count_in_block(block)
            yield shingle_channel.send(block)

    packets = sort_partitions(texts.select("row_key", "text"), "row_key").mapInArrow(
        send_shingles, PACKET_SCHEMA
    )
    frequency_packets = materialize(
        shingle_channel.receive(
            packets,
            lambda shard: home_channel.send(_count_in_corpus(shard)),
            PACKET_SCHEMA,
        )
    )
    return home_channel.receive(
        frequency_packets,
        lambda shard: describe(
            _build_vectors(shard, weighting, corpus_size, min_shared)
        ),
        schema,
    )
