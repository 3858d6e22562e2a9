"""Removing repeated byte strings with a suffix array built from a prefix-free parse (Boucher and others, 2019).

A rolling hash picks *triggers*, which cut the text into phrases that overlap by one trigger. No phrase holds a trigger
except at its ends, so no phrase suffix that includes the closing trigger is a proper prefix of another. Two suffixes of
the corpus are therefore ordered by their phrase suffixes or, if those are equal, by the suffixes of the parse that
follow. Only the dictionary of distinct phrases and the parse are sorted; the order of the corpus is combined from them.

Suffixes are ordered as deep as a repeat is long. Those that agree so far have the same first trigger, so the array is
built in independent shards by trigger, and only for the repetitive text whose triggers occur in several documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, xxhash64

from carelens.llm.arrays import (
    expand_ranges,
    flatten_bytes,
    group_ids,
    make_records,
    hash_ranges,
    is_run_start,
    positions_to_rows,
    runs,
    split_batches_by_size,
)
from carelens.llm.corpus import KeyedDocuments, total_bytes, unpack_row
from carelens.llm.packets import ShuffleChannel, ShardingConfig
from carelens.llm.repeats import (
    ANCHOR,
    LOCATION_FIELDS,
    SPAN,
    remove_spans,
    has_earlier_duplicate,
    find_marked_spans,
    route_records,
    build_record_packets,
    find_shared_regions,
)
from carelens.sources.storage import staged

_GRAM_BYTES = 4
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_SCAN_BYTES = 1 << 17
_PHRASES_PER_BATCH = 1 << 14
# Sample count at which a trigger is a hot key. The sampling rate is set so that this corresponds to half a shard.
_HOT_TRIGGER_SAMPLE_THRESHOLD = 32
_MAX_HOT_TRIGGERS = 1 << 20


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a smaller `doc_id`.

    Adds `removed_spans`, the maximal removed UTF-8 byte ranges (end exclusive), and `kept_bytes`, which is binary
    because a span may split a character. Substrings are compared byte by byte on the original input and never cross
    documents. Null text is treated as empty, and long text is not truncated. Rows with equal IDs are not deduplicated
    against each other, duplicate rows get the same result, and rows with a null ID are excluded from matching. Empty
    input returns an empty result.
    """
    keyed_docs = KeyedDocuments.of(docs)
    spans = _find_repeated_spans(
        keyed_docs.texts.filter(col("doc_id").isNotNull()),
        PrefixFreeParser(min_bytes),
        sharding,
    )
    return unpack_row(
        remove_spans(keyed_docs.joined(spans)),
        removed_spans=col("spans"),
        kept_bytes=col("kept"),
    )


class Parse(NamedTuple):
    """Phrases by closing trigger. Each covers the substrings starting `nearest` to `furthest` bytes before it."""

    triggers: np.ndarray
    rows: np.ndarray
    nearest: np.ndarray
    furthest: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """Splits text into phrases such that every substring of `depth` bytes contains a complete trigger."""

    depth: int

    def __post_init__(self) -> None:
        if not 2 * _GRAM_BYTES <= self.depth <= 500:
            raise ValueError("The length of a repeat must be between 8 and 500 bytes.")

    @property
    def trigger_bytes(self) -> int:
        return (self.depth + _GRAM_BYTES + 1) // 2

    @property
    def reach(self) -> int:
        """The maximum distance in bytes from any position to the next trigger."""
        return self.trigger_bytes - _GRAM_BYTES - 1

    @property
    def occurrence(self) -> np.dtype:
        """The record dtype for one occurrence of a phrase in the parse.

        `spelling` stores the phrase up to its closing trigger (`reach` bytes, left-padded), the parse suffix starting
        at that trigger (`depth` bytes), and then `nearest` and `furthest`.
        """
        return np.dtype(
            [
                ("route", "u4"),
                ("spelling", "u1", self.reach + self.depth + 2),
                *LOCATION_FIELDS,
            ]
        )

    def expected_phrases(self, text_bytes: int) -> int:
        return 2 * text_bytes // (self.reach + 2)

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offsets of windows whose first or last n-gram has the minimum rolling hash.

        These are the closed syncmers of Edgar (2021). Like the usual zero-hash test, the condition depends only on the
        window itself, but it also bounds the gap between triggers.
        """
        num_grams = self.trigger_bytes - _GRAM_BYTES + 1
        positions = [np.empty(0, np.int64)]
        for start in range(0, len(data) - self.trigger_bytes + 1, _SCAN_BYTES):
            chunk = data[start : start + _SCAN_BYTES + self.trigger_bytes - 1]
            hashes = (
                np.ndarray(len(chunk) - _GRAM_BYTES + 1, "<u4", chunk, strides=(1,))
                * _GRAM_MULTIPLIER
            )
            mins, covered = hashes, 1
            while covered < num_grams:
                step = min(covered, num_grams - covered)
                mins = np.minimum(mins[:-step], mins[step:])
                covered = covered + step
            positions.append(
                start
                + np.flatnonzero(
                    (hashes[: len(mins)] == mins) | (hashes[num_grams - 1 :] == mins)
                )
            )
        return np.concatenate(positions)

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Parse]:
        """Yield batches of phrases that cover at least one substring of `depth` bytes within a single text."""
        triggers = self.triggers(data)
        rows = positions_to_rows(triggers, offsets)
        nearest = np.maximum(triggers + self.depth - offsets[rows + 1], 0)
        furthest = np.minimum(
            np.diff(triggers, prepend=-1) - 1, triggers - offsets[rows]
        )
        valid_idx = np.flatnonzero(nearest <= furthest)
        for start in range(0, len(valid_idx), _PHRASES_PER_BATCH):
            batch = valid_idx[start : start + _PHRASES_PER_BATCH]
            yield Parse(triggers[batch], rows[batch], nearest[batch], furthest[batch])

    def anchors(self, texts: pa.RecordBatch) -> Iterator[np.ndarray]:
        data, offsets = flatten_bytes(texts["text"])
        for parse in self.parse(data, offsets):
            hashes = self._trigger_names(data, parse)
            yield make_records(
                ANCHOR, len(hashes), name=hashes, **self._places(texts, offsets, parse)
            )

    def occurrences(
        self, regions: pa.RecordBatch, hot_triggers: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield phrase records keyed by trigger, or by individual substring for `hot_triggers` (must be sorted)."""
        data, offsets = flatten_bytes(regions["text"])
        contexts = sliding_window_view(
            np.pad(data, (self.reach, self.depth)), self.reach + self.depth
        )
        relative_offsets = np.arange(-self.reach, self.depth, dtype=np.int16)
        for parse in self.parse(data, offsets):
            shard_keys = self._trigger_names(data, parse)
            if len(hot_triggers):
                is_hot = (
                    hot_triggers.take(
                        np.searchsorted(hot_triggers, shard_keys), mode="clip"
                    )
                    == shard_keys
                )
                parse, shard_keys = self._string_by_string(
                    data, parse, shard_keys, is_hot
                )
            records = make_records(
                self.occurrence,
                len(shard_keys),
                route=shard_keys >> 32,
                **self._places(regions, offsets, parse)
            )
            records["start"] += regions["offset"].to_numpy()[parse.rows]
            nearest = parse.nearest.astype(np.int16)[:, None]
            furthest = parse.furthest.astype(np.int16)[:, None]
            is_covered = (relative_offsets >= -furthest) & (
                relative_offsets < self.depth - nearest
            )
            records["spelling"][:, :-2] = contexts[parse.triggers] * is_covered
            records["spelling"][:, -2:] = np.hstack([nearest, furthest])
            yield records

    def _string_by_string(
        self, data: np.ndarray, parse: Parse, shard_keys: np.ndarray, is_hot: np.ndarray
    ) -> tuple[Parse, np.ndarray]:
        counts = np.where(is_hot, parse.furthest - parse.nearest + 1, 1)
        idx = np.repeat(np.arange(len(counts)), counts)
        nearest = expand_ranges(parse.nearest, counts)
        triggers = parse.triggers[idx]
        shard_keys = shard_keys[idx]
        is_split = is_hot[idx]
        shard_keys[is_split] = hash_ranges(
            data, (triggers - nearest)[is_split], np.full(is_split.sum(), self.depth)
        )
        return (
            Parse(
                triggers,
                parse.rows[idx],
                nearest,
                np.where(is_split, nearest, parse.furthest[idx]),
            ),
            shard_keys,
        )

    def _trigger_names(self, data: np.ndarray, parse: Parse) -> np.ndarray:
        return hash_ranges(
            data, parse.triggers, np.full(len(parse.triggers), self.trigger_bytes)
        )

    def _places(
        self, texts: pa.RecordBatch, offsets: np.ndarray, parse: Parse
    ) -> dict[str, np.ndarray]:
        return {
            "row_key": texts["row_key"].to_numpy()[parse.rows],
            "doc_id": texts["doc_id"].to_numpy()[parse.rows],
            "start": parse.triggers - parse.furthest - offsets[parse.rows],
            "length": parse.furthest - parse.nearest + self.depth,
        }


def parse_suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array for parse suffixes given as rows of bytes."""
    suffixes = np.ascontiguousarray(suffixes)
    count, depth = suffixes.shape
    strings = pa.Array.from_buffers(
        pa.binary(depth), count, [None, pa.py_buffer(suffixes)]
    )
    order = pc.sort_indices(strings).to_numpy().astype(np.intp)
    sorted_suffixes = suffixes.take(order, axis=0)
    is_mismatch = np.ones((count, depth + 1), bool)
    is_mismatch[1:, :depth] = sorted_suffixes[1:] != sorted_suffixes[:-1]
    return order, is_mismatch.argmax(axis=1)


def dictionary_suffix_ranks(
    prefixes: np.ndarray, lengths: np.ndarray, trigger_ranks: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the rank of each dictionary phrase's suffix starting 0, 1, 2... bytes before its closing trigger.

    `prefixes` holds the bytes before that trigger and `lengths` their lengths. Each ordering is induced from the
    previous one, since a suffix is one byte followed by a suffix that is already ranked.
    """
    ranks = trigger_ranks.astype(np.int64)
    yield ranks
    for distance in range(1, int(lengths.max()) + 1):
        phrases = np.flatnonzero(lengths >= distance)
        keys = prefixes[phrases, -distance].astype(np.int64) << 32 | ranks[phrases]
        order = np.argsort(keys)
        ranks = np.zeros_like(ranks)
        ranks[phrases[order]] = np.cumsum(is_run_start(keys[order]))
        yield ranks


def corpus_suffix_array(
    payloads: np.ndarray, parser: PrefixFreeParser
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Build one shard of the corpus suffix array, with one slice per distance from a suffix to its first trigger.

    Yields that distance, the occurrence indices in suffix order, and whether each suffix differs from the previous
    one within `depth` bytes. Suffixes in different slices always differ, so the slices need not be merged.
    """
    parse_order, lcp = parse_suffix_array(payloads[:, parser.reach : -2])
    payloads = payloads[parse_order]
    nearest = payloads[:, -2].copy()
    furthest = payloads[:, -1].copy()

    phrase_bytes = payloads[:, : parser.reach + parser.trigger_bytes]
    phrase_ids, phrase_count = group_ids(np.hstack([phrase_bytes, furthest[:, None]]))
    dictionary = np.empty(phrase_count, np.intp)
    dictionary[phrase_ids] = np.arange(len(phrase_ids))
    trigger_ranks = np.cumsum(lcp < parser.trigger_bytes)[dictionary]
    all_ranks = dictionary_suffix_ranks(
        payloads[dictionary, : parser.reach], furthest[dictionary], trigger_ranks
    )

    for distance, dictionary_ranks in enumerate(all_ranks):
        parse_ranks = np.flatnonzero((nearest <= distance) & (distance <= furthest))
        sort_keys = np.sort(
            dictionary_ranks[phrase_ids[parse_ranks]] << 32 | parse_ranks
        )
        parse_ranks = sort_keys & 0xFFFFFFFF
        continuation_ids = np.cumsum(lcp < parser.depth - distance)
        yield distance, parse_order[parse_ranks], is_run_start(
            sort_keys >> 32, continuation_ids[parse_ranks]
        )


def _find_repeats_in_shard(
    occurrences: np.ndarray, parser: PrefixFreeParser
) -> np.ndarray:
    """Return one span per phrase with repeated substrings. All contain its trigger, so their union is contiguous."""
    payloads = occurrences["spelling"]
    doc_ids = occurrences["doc_id"].copy()
    nearest = payloads[:, -2].astype(np.int32)
    furthest = payloads[:, -1].astype(np.int32)
    nearest_repeat = np.where(occurrences["is_settled"], nearest, parser.depth)
    furthest_repeat = np.where(occurrences["is_settled"], furthest, -1)

    unresolved = np.flatnonzero(~occurrences["is_settled"])
    for distance, order, is_group_start in (
        corpus_suffix_array(payloads[unresolved], parser) if len(unresolved) else ()
    ):
        order = unresolved[order]
        group_starts = np.flatnonzero(is_group_start)
        ids = doc_ids[order]
        repeats = order[
            ids
            > np.repeat(
                np.minimum.reduceat(ids, group_starts),
                np.diff(group_starts, append=len(ids)),
            )
        ]
        nearest_repeat[repeats] = np.minimum(nearest_repeat[repeats], distance)
        furthest_repeat[repeats] = distance

    spans = make_records(
        SPAN,
        len(occurrences),
        row_key=occurrences["row_key"],
        start=occurrences["start"] + furthest - furthest_repeat,
        length=furthest_repeat - nearest_repeat + parser.depth,
    )
    return spans.compress(furthest_repeat >= 0)


def _settle_duplicate_occurrences(occurrences: np.ndarray) -> None:
    """Mark duplicates within a block in place. Only the earliest document's copy needs a suffix array entry."""
    occurrences["is_settled"] = has_earlier_duplicate(occurrences, "spelling")
    occurrences["spelling"][occurrences["is_settled"], :-2] = 0


def _find_hot_triggers(
    texts: DataFrame, parser: PrefixFreeParser, shard_records: int
) -> np.ndarray:
    """Sample the texts for triggers that would skew a shard. These only affect load balancing, not the result."""

    def count_triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors in (
            chunk
            for batch in split_batches_by_size(batches)
            for chunk in parser.anchors(batch)
        ):
            anchors = anchors.take(np.lexsort([anchors["row_key"], anchors["name"]]))
            hashes = anchors["name"][is_run_start(anchors["name"], anchors["row_key"])]
            run_starts, counts = runs(hashes)
            yield pa.record_batch(
                {"name": hashes[run_starts].view(np.int64), "documents": counts}
            )

    sample_modulus = max(1, shard_records // (2 * _HOT_TRIGGER_SAMPLE_THRESHOLD))
    sample = texts.filter(pmod(xxhash64("row_key"), sample_modulus) == 0)
    counts = sample.mapInArrow(count_triggers, "name bigint, documents bigint")
    totals = counts.groupBy("name").agg(F.sum("documents").alias("documents"))
    hot_triggers = totals.filter(
        col("documents") >= _HOT_TRIGGER_SAMPLE_THRESHOLD
    ).orderBy(desc("documents"), "name")
    return np.sort(
        hot_triggers.limit(_MAX_HOT_TRIGGERS)
        .toArrow()["name"]
        .to_numpy()
        .view(np.uint64)
    )


@staged
def _find_repeated_spans(
    texts: DataFrame, parser: PrefixFreeParser, sharding: ShardingConfig
) -> DataFrame:
    def route(occurrences: np.ndarray) -> np.ndarray:
        return route_records(occurrences, occurrences["route"].astype(np.uint64) << 32)

    regions, region_bytes = find_shared_regions(
        texts, parser.anchors, parser.expected_phrases(total_bytes(texts)), sharding
    )
    channel = ShuffleChannel(
        parser.occurrence, route, parser.expected_phrases(region_bytes), sharding
    )
    hot_triggers = _find_hot_triggers(texts, parser, channel.shard_records)
    packets = build_record_packets(
        regions,
        lambda batch: parser.occurrences(batch, hot_triggers),
        _settle_duplicate_occurrences,
        channel,
    )
    return find_marked_spans(
        packets,
        channel,
        lambda occurrences: _find_repeats_in_shard(occurrences, parser),
    )
