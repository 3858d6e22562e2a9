"""Shared pipeline for word-level and byte-level substring deduplication.

Both first fingerprint *anchors*: short, content-defined substrings chosen so that every occurrence of a duplicate
contains the same anchor. Text whose anchors appear in no other document cannot be a duplicate and is pruned. The
remaining candidate *regions* go through each operator's exact matching step, and the byte spans it marks are merged
and removed.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    inline,
    length,
    lit,
    struct,
    substring,
    transform,
    zip_with,
)

from carelens.llm.arrays import (
    group_ids,
    group_minimum,
    make_records,
    mix64,
    is_run_start,
    split_batches_by_size,
)
from carelens.llm.corpus import sort_partitions, text_or_empty
from carelens.llm.packets import PACKET_SCHEMA, ShuffleChannel, ShardingConfig
from carelens.operators.rows import with_column_once
from carelens.sources.storage import materialize

# A byte range in a document. `is_settled` is set once a task finds a matching record in an earlier document.
LOCATION_FIELDS = [
    ("row_key", "i8"),
    ("doc_id", "i8"),
    ("start", "i4"),
    ("length", "i4"),
    ("is_settled", "?"),
]
ANCHOR = np.dtype([("name", "u8"), ("is_shared", "?"), *LOCATION_FIELDS])
SPAN = np.dtype([("row_key", "i8"), ("start", "i4"), ("length", "i4")])

_SPANS_TYPE = "array<struct<start:int,end:int>>"

Reader = Callable[[pa.RecordBatch], Iterable[np.ndarray]]


def has_earlier_duplicate(records: np.ndarray, field: str) -> np.ndarray:
    """Return a mask of records whose `field` value also occurs in a record with a smaller `doc_id`."""
    return records["doc_id"] > group_minimum(
        records["doc_id"], *group_ids(records[field])
    )


def route_records(records: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return shuffle keys. Known duplicates need no more comparisons, so key them by document to avoid hot-key skew."""
    return np.where(records["is_settled"], mix64(records["row_key"]), hashes)


def build_record_packets(
    texts: DataFrame,
    reader: Reader,
    combiner: Callable[[np.ndarray], None],
    channel: ShuffleChannel,
) -> DataFrame:
    """Extract records with `reader`, apply the map-side `combiner` to each block, and serialize them as packets."""

    def read_and_send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in channel.blocks(
            chunk for batch in split_batches_by_size(batches) for chunk in reader(batch)
        ):
            combiner(block)
            yield channel.send(block)

    return texts.mapInArrow(read_and_send, PACKET_SCHEMA)


def find_marked_spans(
    packets: DataFrame,
    channel: ShuffleChannel,
    mark: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Apply `mark` to each shard and merge the resulting spans per document, returning `(row_key, spans)`."""
    span_channel = ShuffleChannel(
        SPAN,
        lambda spans: mix64(spans["row_key"]),
        2 * channel.expected_records,
        channel.sharding,
    )

    def mark_and_send(records: np.ndarray) -> pa.RecordBatch:
        locations = mark(records)
        return span_channel.send(
            make_records(
                SPAN, len(locations), **{name: locations[name] for name in SPAN.names}
            )
        )

    span_packets = channel.receive(packets, mark_and_send, PACKET_SCHEMA)
    return span_channel.receive(
        span_packets, _merge_spans, f"row_key bigint, spans {_SPANS_TYPE}"
    )


def _merge_spans(spans: np.ndarray) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans. A document index in the high 32 bits keeps documents' ranges disjoint."""
    doc_indices, num_docs = group_ids(spans["row_key"])
    row_keys = np.empty(num_docs, np.int64)
    row_keys[doc_indices] = spans["row_key"]
    starts = (doc_indices << 32) + spans["start"]
    starts, ends = np.sort(starts), np.sort(starts + spans["length"])
    is_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, is_gap)]
    ends = ends[np.append(is_gap, True)]
    merged = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    list_offsets = np.flatnonzero(np.append(is_run_start(starts >> 32), True)).astype(
        np.int32
    )
    return pa.record_batch(
        {"row_key": row_keys, "spans": pa.ListArray.from_arrays(list_offsets, merged)}
    )


def _mark_shared(anchors: np.ndarray) -> None:
    groups, num_groups = group_ids(anchors["name"])
    is_duplicate = anchors["doc_id"] > group_minimum(
        anchors["doc_id"], groups, num_groups
    )
    has_duplicate = np.zeros(num_groups, bool)
    has_duplicate[groups[is_duplicate]] = True
    anchors["is_settled"] |= is_duplicate
    anchors["is_shared"] |= has_duplicate[groups]


def _filter_shared(anchors: np.ndarray) -> np.ndarray:
    _mark_shared(anchors)
    return anchors.compress(anchors["is_shared"])


def find_shared_regions(
    texts: DataFrame,
    read_anchors: Reader,
    expected_anchors: int,
    sharding: ShardingConfig,
) -> tuple[DataFrame, int]:
    """Return the text regions around anchors shared by multiple documents, and their total size in bytes.

    Each region is a row of `row_key`, `doc_id`, `offset` and binary `text`. Hash collisions only enlarge the regions.
    """
    channel = ShuffleChannel(
        ANCHOR,
        lambda anchors: route_records(anchors, anchors["name"]),
        expected_anchors,
        sharding,
    )
    packets = build_record_packets(
        sort_partitions(texts, "row_key"), read_anchors, _mark_shared, channel
    )
    candidate_spans = materialize(find_marked_spans(packets, channel, _filter_shared))
    total_bytes = candidate_spans.agg(F.sum(span_bytes(col("spans")))).first()[0] or 0

    candidates = sort_partitions(texts.join(candidate_spans, "row_key"), "row_key")
    regions = transform(
        "spans",
        lambda span: struct(
            span["start"].alias("offset"),
            _slice_bytes(span["start"], span["end"]).alias("text"),
        ),
    )
    return (
        with_column_once(candidates, "data", _as_bytes("text")).select(
            "row_key", "doc_id", inline(regions)
        ),
        total_bytes,
    )


def span_bytes(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _as_bytes(text_col: str) -> Column:
    return text_or_empty(text_col).cast("binary")


def _slice_bytes(start: Column, end: Column) -> Column:
    return substring("data", start + 1, end - start)


def remove_spans(df: DataFrame) -> DataFrame:
    """Remove the nullable `spans` from `row.text`, returning `row`, `spans` and the remaining bytes as `kept`."""
    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    prepared = df.select(
        "row",
        inline(
            array(struct(spans.alias("spans"), _as_bytes("row.text").alias("data")))
        ),
    )
    gap_starts = array_prepend("spans.end", 0)
    gap_ends = array_append("spans.start", length("data"))
    # Casting binary to string does not validate UTF-8, so `array_join` can concatenate the slices in a single pass.
    gaps = zip_with(
        gap_starts, gap_ends, lambda start, end: _slice_bytes(start, end).cast("string")
    )
    return prepared.select(
        "row", "spans", array_join(gaps, "").cast("binary").alias("kept")
    )
