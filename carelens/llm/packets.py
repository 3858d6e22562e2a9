"""Batched, compressed shuffle for workloads that emit several small records per word of a corpus.

Shuffling one row per record would move many times more data than the text itself. Instead, each task emits one row
(a packet) per shard, holding that shard's records as compressed columns, and Spark groups those rows by shard.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from carelens.llm.arrays import release_memory, runs

PACKET_SCHEMA = "shard bigint, columns array<binary>"
_ARROW_SCHEMA = pa.schema({"shard": pa.int64(), "columns": pa.list_(pa.binary())})


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for partitioning records into shards. These do not affect results.

    Each task buffers about `shard_bytes` of records at a time and writes to at most `fan_out` shards to avoid small
    packets. Higher shard counts use multiple shuffle rounds.
    """

    shard_bytes: int = 16 << 20
    min_shards: int = 16
    fan_out: int = 1024


@dataclass(frozen=True)
class ShuffleChannel:
    """Hash-partitions records so that those with the same 64-bit `route` hash land in the same shard."""

    dtype: np.dtype
    route: Callable[[np.ndarray], np.ndarray]
    expected_records: int
    sharding: ShardingConfig

    @property
    def shard_records(self) -> int:
        return max(1, self.sharding.shard_bytes // self.dtype.itemsize)

    @property
    def shards(self) -> int:
        return max(
            self.sharding.min_shards,
            math.ceil(self.expected_records / self.shard_records),
        )

    def blocks(self, chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Buffer a task's records into roughly shard-sized blocks for map-side combining and shuffling."""
        buffer, num_records = [], 0
        for chunk in chunks:
            buffer.append(chunk.view(np.uint8))
            num_records += len(chunk)
            if num_records >= self.shard_records:
                block = np.concatenate(buffer).view(self.dtype)
                buffer = []
                num_records = 0
                yield block
        if num_records:
            yield np.concatenate(buffer).view(self.dtype)

    def send(self, records: np.ndarray) -> pa.RecordBatch:
        """Partition and serialize records into `PACKET_SCHEMA` rows."""
        return self._deal(records, self._strides()[0])

    def receive(
        self,
        packets: DataFrame,
        reducer: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply `reducer` to all records of each shard. Record order is not guaranteed."""
        for stride in self._strides()[1:]:
            packets = self._per_shard(
                packets,
                lambda records, stride=stride: self._deal(records, stride),
                PACKET_SCHEMA,
            )
        return self._per_shard(packets, reducer, schema)

    def _strides(self) -> list[int]:
        """Return the number of adjacent shards per target range in each shuffle round."""
        num_rounds = max(1, math.ceil(math.log(self.shards, self.sharding.fan_out)))
        radix = math.ceil(self.shards ** (1 / num_rounds))
        return [radix**exponent for exponent in reversed(range(num_rounds))]

    def _deal(self, records: np.ndarray, stride: int) -> pa.RecordBatch:
        hashes = self.route(records)
        # Partition on the high bits so that they are nearly constant within a shard and compress well.
        targets = ((hashes >> 32) * np.uint64(self.shards) >> 32) // np.uint64(stride)
        order = np.argsort(
            targets.astype(np.min_scalar_type(self.shards // stride)), kind="stable"
        )
        records = records.take(order)
        hashes = hashes[order]
        targets = targets[order]
        compressor = zstandard.ZstdCompressor(level=1)
        shard_ids = []
        columns = []
        for start, count in zip(*runs(targets)):
            packet = records[start : start + count]
            # Intermediate rounds can use any shard in the target range. Summing makes the choice order-independent.
            shard_ids.append(
                int(targets[start]) * stride
                + int(hashes[start : start + count].sum()) % stride
            )
            columns.append(
                [
                    compressor.compress(_encode(packet[name]))
                    for name in self.dtype.names
                ]
            )
        return pa.record_batch([shard_ids, columns], schema=_ARROW_SCHEMA)

    def _per_shard(
        self,
        packets: DataFrame,
        reducer: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        dtype = self.dtype

        def decode_and_reduce(shard: pa.Table) -> pa.Table:
            result = pa.Table.from_batches([reducer(_decode_packets(shard, dtype))])
            release_memory()
            return result

        return packets.groupBy("shard").applyInArrow(decode_and_reduce, schema)


def _encode(column: np.ndarray) -> bytes:
    """Serialize a column for better compression: delta-encode int64 ids and byte-shuffle scalar values."""
    if column.ndim > 1:
        return column.tobytes()
    column = column.copy()
    if column.dtype == np.int64:
        column[1:] -= column[:-1]
    return (
        column.view(np.uint8).reshape(len(column), column.itemsize).T.copy().tobytes()
    )


def _decode(encoded: bytes, dtype: np.dtype) -> np.ndarray:
    if dtype.shape:
        return np.frombuffer(encoded, dtype)
    column = (
        np.frombuffer(encoded, np.uint8)
        .reshape(dtype.itemsize, -1)
        .T.copy()
        .view(dtype)
        .ravel()
    )
    return column.cumsum() if dtype == np.int64 else column


def _decode_packets(shard: pa.Table, dtype: np.dtype) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    records = None
    for name, chunks in zip(dtype.names, zip(*shard["columns"].to_pylist())):
        column = np.concatenate(
            [_decode(decompress(chunk), dtype[name]) for chunk in chunks]
        )
        records = np.empty(len(column), dtype) if records is None else records
        records[name] = column
    return records
