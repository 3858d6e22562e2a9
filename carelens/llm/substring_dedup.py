"""Word-level substring deduplication using recompression (Jeż, 2015).

Each round first replaces every run of one symbol with a new symbol ID. It then partitions the symbols into left and
right sets and replaces every left-right pair with a new ID. The context of a word window can only affect how its two
ends are merged, so its interior compresses to the same symbols wherever it occurs.

The corpus is recompressed twice. A prefilter pass uses hashes as IDs, so all its rounds fit into one scan. The *core*
of a window is its interior after the last round that retains enough of it. Text whose cores occur in no other document
cannot be a duplicate. The remaining text is recompressed in Spark rounds, each of which gathers the words or pairs of
all tasks, with their runs, and assigns IDs from one global dictionary. A window's *signature* is the sequence of
highest-level symbols that encode it regardless of context. Two windows are equal if and only if their signatures are.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from carelens.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    flatten_bytes,
    make_records,
    mix64,
    lengths_to_offsets,
    runs,
)
from carelens.llm.corpus import KeyedDocuments, total_bytes, unpack_row
from carelens.llm.packets import PACKET_SCHEMA, ShuffleChannel, ShardingConfig
from carelens.llm.repeats import (
    ANCHOR,
    LOCATION_FIELDS,
    remove_spans,
    has_earlier_duplicate,
    find_marked_spans,
    route_records,
    find_shared_regions,
)
from carelens.llm.words import Words, is_word_byte, split_words
from carelens.operators.rows import shuffle_partitions
from carelens.sources.buckets import BucketedCopy
from carelens.sources.storage import materialize, stage_scope, staged

_WINDOW = np.dtype([("name", "u8", 2), *LOCATION_FIELDS])
_WINDOWS_PER_BATCH = 1 << 16
# One step for words, then three rounds of runs and pairs. The step count does not affect the result.
_RECOMPRESSION_STEPS = 7
_ID_REMAP_SCHEMA = "block bigint, renamed array<struct<proposed: bigint, name: bigint>>"
# These two estimates are only used to size the shards.
_BYTES_PER_WORD = 6
_WORDS_PER_CORE = 2


def remove_repeated_words(
    docs: DataFrame, min_words: int = 13, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every sequence of `min_words` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and not normalized. Sequences are compared on the original input using 128-bit
    digests of their signatures. Adds `removed_spans`, as UTF-8 byte ranges (end exclusive), and `kept_text`, which
    preserves the whitespace around removed spans. Null text is treated as empty, and long text is not truncated. Rows
    with equal IDs are not deduplicated against each other, duplicate rows get the same result, and rows with a null ID
    are excluded from matching. Empty input returns an empty result.
    """
    if min_words < 1:
        raise ValueError("A repeat has at least one word.")
    keyed_docs = KeyedDocuments.of(docs)
    spans = _find_repeated_spans(
        keyed_docs.texts.filter(col("doc_id").isNotNull()), min_words, sharding
    )
    deduplicated = remove_spans(keyed_docs.joined(spans))
    return unpack_row(
        deduplicated, removed_spans=col("spans"), kept_text=col("kept").cast("string")
    )


class Level(NamedTuple):
    """One recompression level: symbol IDs, their word offsets (plus the end offset), and a mask of new symbols."""

    names: np.ndarray
    bounds: np.ndarray
    is_new: np.ndarray


class Merges(NamedTuple):
    """Masks for one step: which adjacent symbols merge, and which could merge left or right based on their ID alone."""

    joins_next: np.ndarray
    may_join_previous: np.ndarray
    may_join_next: np.ndarray

    def surviving_bounds(self) -> np.ndarray:
        return np.concatenate([[True], ~self.joins_next, [True]])

    def interiors(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map symbol ranges to the next level, excluding edge symbols that could merge outside the range."""
        is_boundary = self.surviving_bounds()
        cumulative_bounds = np.cumsum(is_boundary)
        start = start + self.may_join_previous[start]
        stop = stop - self.may_join_next[stop - 1]
        return (
            cumulative_bounds[start] - is_boundary[start],
            cumulative_bounds[stop] - 1,
        )


def find_runs(level: Level) -> Merges:
    """Find equal adjacent symbols. Only new symbols can form runs, since older runs are already compressed."""
    return Merges(level.names[:-1] == level.names[1:], level.is_new, level.is_new)


def find_pairs(level: Level, step: int) -> Merges:
    """Find left-right symbol pairs, using a different hash-based split into left and right in each round."""
    is_left = mix64(level.names + np.uint64(step)).view(np.int64) < 0
    return Merges(is_left[:-1] & ~is_left[1:], ~is_left, is_left)


def find_merges(level: Level, step: int) -> Merges:
    return find_pairs(level, step) if step % 2 else find_runs(level)


def build_next_level(level: Level, is_boundary: np.ndarray, step: int) -> Level:
    """Build the next level by merging the symbols between retained boundaries. New symbols get hashes as IDs."""
    boundaries = np.flatnonzero(is_boundary)
    sizes = np.diff(boundaries)
    ids = level.names[boundaries[:-1]]
    is_new = sizes > 1
    new_idx = np.flatnonzero(is_new)
    salt = (sizes[new_idx] << 16 | step).astype(np.uint64)
    ids[new_idx] = mix64(
        mix64(ids[new_idx] + salt) ^ level.names[boundaries[new_idx + 1] - 1]
    )
    return Level(ids, level.bounds[boundaries], is_new)


def hash_window_cores(
    word_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the hash of each window's core, which depends only on the words in that window."""
    level = Level(
        word_hashes, np.arange(len(word_hashes) + 1), np.ones(len(word_hashes), bool)
    )
    min_core_words = max(1, 2 * width // 5)
    core_hashes = np.empty(len(window_starts), np.uint64)
    windows = np.arange(len(window_starts))
    start = window_starts
    stop = window_starts + width
    for step in count():
        if not len(windows):
            return core_hashes
        merges = find_merges(level, step)
        next_start, next_stop = merges.interiors(start, stop)
        next_level = build_next_level(level, merges.surviving_bounds(), step)

        is_active = (
            next_level.bounds[next_stop] - next_level.bounds[next_start]
            >= min_core_words
        )
        done = np.flatnonzero(~is_active)
        if len(done):
            core_hashes[windows[done]] = _hash_symbol_ranges(
                level.names, start[done], stop[done]
            )
            active = np.flatnonzero(is_active)
            windows = windows[active]
            next_start = next_start[active]
            next_stop = next_stop[active]
        level = next_level
        start = next_start
        stop = next_stop


def _hash_symbol_ranges(
    ids: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Hash each symbol range from its first symbol and all its adjacent pairs."""
    pair_prefix_sums = np.zeros(len(ids), np.uint64)
    np.cumsum(mix64(ids[:-1] * GOLDEN_GAMMA + ids[1:]), out=pair_prefix_sums[1:])
    return mix64(ids[start] + pair_prefix_sums[stop - 1] - pair_prefix_sums[start])


def _iter_window_batches(
    words: Words, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of windows as first-word indices, row indices, and the hashes of all words they span."""
    starts, rows = words.windows(width)
    for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch = slice(offset, offset + _WINDOWS_PER_BATCH)
        yield starts[batch], rows[batch], words.names[
            starts[offset] : starts[batch][-1] + width
        ]


def _places(
    texts: pa.RecordBatch,
    words: Words,
    rows: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> dict:
    _, offsets = flatten_bytes(texts["text"])
    return {
        "row_key": texts["row_key"].to_numpy()[rows],
        "doc_id": texts["doc_id"].to_numpy()[rows],
        "start": words.starts[first] - offsets[rows],
        "length": words.ends[last] - words.starts[first],
    }


def _extract_core_anchors(texts: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """Yield batches of anchors, with one anchor per run of consecutive windows that share a core."""
    words = split_words(texts["text"])
    for starts, rows, word_hashes in _iter_window_batches(words, width):
        core_hashes = hash_window_cores(word_hashes, starts - starts[0], width)
        run_idx, lengths = runs(core_hashes, rows)
        locations = _places(
            texts,
            words,
            rows[run_idx],
            starts[run_idx],
            starts[run_idx] + lengths + width - 2,
        )
        yield make_records(ANCHOR, len(run_idx), name=core_hashes[run_idx], **locations)


def compute_window_signatures(
    levels: list[Level], window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Hash each window's signature: the symbols left at its two ends at each level, together with their offsets."""
    digests = np.zeros((2, len(window_starts)), np.uint64)
    windows, start, stop = (
        np.arange(len(window_starts)),
        window_starts,
        window_starts + width,
    )
    for step, level in enumerate(levels):
        merges = find_merges(level, step)
        (next_start, next_stop), boundaries = merges.interiors(
            start, stop
        ), np.flatnonzero(merges.surviving_bounds())
        is_active = (next_start < next_stop) & (step + 1 < len(levels))
        inner_start, inner_stop = (
            np.where(is_active, boundaries[edge], stop)
            for edge in (next_start, next_stop)
        )
        symbol_hashes = [mix64(level.names), mix64(~level.names)]
        for positions, ends in ((start, inner_start), (inner_stop, stop)):
            window_idx = windows
            while len(remaining := np.flatnonzero(positions < ends)):
                window_idx = window_idx[remaining]
                positions = positions[remaining]
                ends = ends[remaining]
                offsets = (level.bounds[positions] - window_starts[window_idx]).astype(
                    np.uint64
                )
                for digest_half, hashes in zip(digests, symbol_hashes):
                    digest_half[window_idx] += mix64(hashes[positions] + offsets)
                positions = positions + 1
        windows, start, stop = (
            windows[is_active],
            next_start[is_active],
            next_stop[is_active],
        )
    return digests.T


class Block:
    """Recompression state for a group of regions: `levels` with resolved IDs, plus the unresolved next level.

    A block proposes a local ID for each distinct word, run or pair. The minimum across blocks becomes the global ID,
    so a block only needs the mappings for IDs that changed, which are passed in `renamed`.
    """

    def __init__(self, regions: pa.Table, renamed: pa.Table, steps: int) -> None:
        self.regions = pa.concat_batches(
            regions.sort_by("offset").sort_by("row_key").to_batches()
        )
        self.words = split_words(self.regions["text"], hashed=False)
        self.levels = []
        self._next_proposal = regions["block"][0].as_py() << 32
        local_ids, global_ids = (
            field.to_numpy()
            for field in renamed["renamed"].combine_chunks().flatten().flatten()
        )

        (data, _), lengths = (
            flatten_bytes(self.regions["text"]),
            self.words.ends - self.words.starts,
        )
        self._spellings = binary_array(
            data[is_word_byte(data)], lengths_to_offsets(lengths)
        ).dictionary_encode()
        self._unnamed = Level(
            self.words.names, np.arange(len(lengths) + 1), np.ones(len(lengths), bool)
        )
        for _ in range(steps):
            ids = self._proposals()
            in_level = (local_ids >= self._next_proposal) & (
                local_ids < self._next_proposal + len(ids)
            )
            ids[local_ids[in_level] - self._next_proposal] = global_ids[in_level]
            self._name_level(ids)

    def requests(self) -> pa.Table:
        """Return ID requests for the next level's new words or pairs and their runs. This invalidates the block.

        Local IDs already show which adjacent symbols are equal, so runs need not wait for global IDs. A run's key is
        its symbol's key, a space and its length, which cannot collide with the key of a word or pair.
        """
        keys = self._spellings.dictionary
        local_ids = self._proposals()
        base_id = self._next_proposal
        self._name_level(local_ids)
        symbols, lengths = (
            flatten_bytes(self._spellings.dictionary)[0].view(np.int64).reshape(-1, 2).T
        )
        digits = pa.array(lengths).cast(pa.string()).cast(keys.type)
        separator = pa.scalar(b" ", keys.type)
        run_keys = pc.binary_join_element_wise(
            keys.take(symbols - base_id), digits, separator
        )
        local_ids = np.concatenate([local_ids, self._proposals()])
        return pa.table(
            {"spelling": pa.concat_arrays([keys, run_keys]), "proposed": local_ids}
        )

    def windows(self, width: int) -> np.ndarray:
        starts, rows = self.words.windows(width)
        locations = _places(self.regions, self.words, rows, starts, starts + width - 1)
        locations["start"] += self.regions["offset"].to_numpy()[rows]
        return make_records(
            _WINDOW,
            len(starts),
            name=compute_window_signatures(self.levels, starts, width),
            **locations,
        )

    def _proposals(self) -> np.ndarray:
        return self._next_proposal + np.arange(len(self._spellings.dictionary))

    def _name_level(self, ids: np.ndarray) -> None:
        level = self._unnamed
        level.names[level.is_new] = ids[self._spellings.indices.to_numpy()]
        self._next_proposal += len(ids)
        self._unnamed = self._merge(level, len(self.levels))
        self.levels.append(level)

    def _merge(self, level: Level, step: int) -> Level:
        """Build the next level without assigning IDs. Pairs are keyed by both symbols, runs by symbol and length."""
        boundaries = np.flatnonzero(find_merges(level, step).surviving_bounds())
        sizes = np.diff(boundaries)
        starts, is_new = boundaries[:-1], sizes > 1
        key_suffixes = (
            level.names[starts[is_new] + 1]
            if step % 2
            else sizes[is_new].astype(np.uint64)
        )
        key_bytes = (
            np.column_stack([level.names[starts[is_new]], key_suffixes])
            .ravel()
            .view(np.uint8)
        )
        self._spellings = binary_array(
            key_bytes, np.arange(0, len(key_bytes) + 1, 16)
        ).dictionary_encode()
        return Level(level.names[starts], level.bounds[boundaries], is_new)


def _assign_blocks(regions: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each region a size-bounded `block`, co-locating equal prefixes so that duplicates share ID requests."""
    num_partitions = shuffle_partitions(regions)
    sort_keys = [xxhash64(substring("text", 1, 32)), "row_key"]

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            starts = offset + lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy()
            )
            blocks = (
                starts[:-1] // block_bytes * num_partitions
                + TaskContext.get().partitionId()
            )
            offset = starts[-1]
            yield batch.append_column("block", pa.array(blocks))

    ordered = (
        materialize(regions)
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return ordered.mapInArrow(add_block_ids, f"{ordered.schema.toDDL()}, block bigint")


def _resolve_global_ids(regions: DataFrame, renamed: DataFrame, step: int) -> DataFrame:
    """Resolve IDs for this step and the next in one Spark round, returning each block's remapped local IDs."""

    def build_requests(block_regions: pa.Table, id_remaps: pa.Table) -> pa.Table:
        return Block(block_regions, id_remaps, step).requests()

    blocks = regions.groupBy("block").cogroup(renamed.groupBy("block"))
    requests = blocks.applyInArrow(build_requests, "spelling binary, proposed bigint")
    # Skew is bounded: a block requests each key once, so even the most frequent word has only one row per block.
    remaps = requests.withColumn(
        "name", F.min("proposed").over(Window.partitionBy("spelling"))
    ).filter("name < proposed")
    by_block = remaps.groupBy(shiftright("proposed", 32).alias("block"))
    return by_block.agg(collect_list(struct("proposed", "name")).alias("renamed"))


def _settle_duplicate_windows(windows: np.ndarray) -> None:
    windows["is_settled"] = has_earlier_duplicate(windows, "name")
    windows["name"][windows["is_settled"]] = 0


def _find_repeats_in_shard(windows: np.ndarray) -> np.ndarray:
    return windows.compress(
        windows["is_settled"] | has_earlier_duplicate(windows, "name")
    )


@staged
def _find_repeated_spans(
    texts: DataFrame, width: int, sharding: ShardingConfig
) -> DataFrame:
    def route(windows: np.ndarray) -> np.ndarray:
        return route_records(windows, windows["name"][:, 0])

    expected_cores = total_bytes(texts) // (_BYTES_PER_WORD * _WORDS_PER_CORE)
    regions, region_bytes = find_shared_regions(
        texts,
        lambda batch: _extract_core_anchors(batch, width),
        expected_cores,
        sharding,
    )
    channel = ShuffleChannel(_WINDOW, route, region_bytes // _BYTES_PER_WORD, sharding)

    # Every round cogroups each block with its ID mappings. Bucket both tables identically to avoid a shuffle.
    bucketed_regions = BucketedCopy(
        texts.sparkSession,
        f"{regions.schema.toDDL()}, block bigint",
        "block",
        channel.shards,
    )
    renamed = BucketedCopy(
        texts.sparkSession, _ID_REMAP_SCHEMA, "block", channel.shards
    )
    with stage_scope():
        bucketed_regions.append(
            _assign_blocks(regions, channel.shard_records * _BYTES_PER_WORD)
        )
    for step in range(0, _RECOMPRESSION_STEPS, 2):
        renamed.append(
            _resolve_global_ids(bucketed_regions.read(), renamed.read(), step)
        )

    def send_signatures(block_regions: pa.Table, id_remaps: pa.Table) -> pa.Table:
        windows = Block(block_regions, id_remaps, _RECOMPRESSION_STEPS).windows(width)
        _settle_duplicate_windows(windows)
        return pa.table(channel.send(windows))

    blocks = (
        bucketed_regions.read()
        .groupBy("block")
        .cogroup(renamed.read().groupBy("block"))
    )
    return find_marked_spans(
        blocks.applyInArrow(send_signatures, PACKET_SCHEMA),
        channel,
        _find_repeats_in_shard,
    )
