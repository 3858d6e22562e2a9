"""Pack documents into training sequences with sum-of-squares online bin packing (Csirik et al., 2006).

A histogram counts the open sequences at each fill level. Each document is placed to minimize the sum of the squared
counts. This keeps a few gaps of every size available, so later documents are likely to fit exactly.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    spark_partition_id,
    struct,
)

from carelens.llm.arrays import split_batches_by_size
from carelens.llm.corpus import sort_partitions, text_or_empty
from carelens.llm.tokens import WordwiseTokenizer, read_tokenizer, splits_at_words

ID_BYTES = 4

_BYTES_PER_BATCH = 2 << 20
_SEQUENCES_PER_PARTITION = 1 << 36
_NUMERIC_COLUMNS = ("doc_id", "doc_tokens", "start", "length", "sequence_id", "offset")
_PIECE_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in _NUMERIC_COLUMNS), "ids binary"]
)
_ARROW_SCHEMA = pa.schema(
    {**dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()), "ids": pa.binary()}
)


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes

    def part(self, offset: int, length: int) -> "Piece":
        token_ids = self.ids[offset * ID_BYTES : (offset + length) * ID_BYTES]
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + offset,
            len(token_ids) // ID_BYTES,
            token_ids,
        )


class SumOfSquaresPacker:
    """Streaming bin packer that consumes documents and yields completed sequences as lists of pieces."""

    def __init__(self, capacity: int, max_open: int, min_piece: int) -> None:
        self.capacity = capacity
        self.max_open = max_open
        self.min_piece = min_piece
        self.counts = np.zeros(capacity + 1, np.int32)
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)
        self._open_count = 0

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Add a document and yield completed sequences. Documents longer than `capacity` fill whole sequences first."""
        for offset in range(0, document.length, self.capacity):
            piece = document.part(offset, self.capacity)
            level = self.best_level(piece.length)
            sequence = self._take(level) if level else []
            sequence.append(piece)
            if level + piece.length == self.capacity:
                yield sequence
            else:
                self._put(level + piece.length, sequence)
        if self._open_count > self.max_open:
            yield from self.finish()

    def best_level(self, length: int) -> int:
        """Return the lowest-cost fill level for a piece, or 0 for a new sequence. Ties go to the highest level."""
        source_counts = self.counts[: self.capacity - length + 1]
        target_counts = self.counts[length:]
        cost_delta = np.where(
            source_counts > 0, 1 - 2 * source_counts, np.iinfo(np.int32).max // 2
        )
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * target_counts[:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def finish(self) -> Iterator[list[Piece]]:
        """Flush all open sequences, filling the fullest ones with pieces from the emptiest.

        A piece is split only if both parts have at least `min_piece` tokens.
        """
        levels = np.repeat(np.arange(self.capacity + 1), self.counts).tolist()
        pending = deque(self._take(level) for level in levels)
        while pending:
            sequence = pending.pop()
            remaining = self.capacity - sum(piece.length for piece in sequence)
            while pending and remaining:
                source = pending[0]
                piece = source[-1]
                split_at = (
                    piece.length
                    if piece.length <= remaining
                    else min(remaining, piece.length - self.min_piece)
                )
                if split_at < min(self.min_piece, piece.length):
                    break
                sequence.append(piece.part(0, split_at))
                remaining -= split_at
                source[-1:] = (
                    [piece.part(split_at, piece.length)]
                    if split_at < piece.length
                    else []
                )
                if not source:
                    pending.popleft()
            yield sequence

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self._open_count -= 1
        return self._open[level].pop()

    def _put(self, level: int, sequence: list[Piece]) -> None:
        self.counts[level] += 1
        self._open_count += 1
        self._open[level].append(sequence)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    eos_id: int = 1,
    min_piece: int = 8,
    max_open: int = 8192,
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each, and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `doc_tokens`, `start` and `length` within the document, `sequence_id`, `offset`
    within the sequence, and `ids` as little-endian uint32 values. Every token belongs to exactly one piece.

    Partitions are packed independently, so there is no shuffle; sequence ids are unique but not consecutive.
    A document is split only if it exceeds `capacity`, or to fill open sequences when they are flushed (at the end of a
    partition or when more than `max_open` are open). Null and empty texts produce only the EOS token. Null ids and
    duplicate rows are packed normally, other columns are dropped, and empty input returns no pieces.
    """
    if min(capacity, min_piece) < 1:
        raise ValueError("Sequences and pieces hold at least one token.")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )
    is_wordwise = splits_at_words(tokenizer_broadcast.value)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity, max_open, min_piece)
        tokenizer = None
        next_id = 0
        for batch in split_batches_by_size(batches, _BYTES_PER_BATCH):
            if tokenizer is None:
                tokenizer = WordwiseTokenizer(tokenizer_broadcast.value, is_wordwise)
                next_id = batch["partition"][0].as_py() * _SEQUENCES_PER_PARTITION
            ids, offsets = tokenizer.encode(batch["text"])
            completed = []
            for doc_id, start, end in zip(
                batch["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
            ):
                num_tokens = end - start + 1
                completed += packer.add(
                    Piece(
                        doc_id,
                        num_tokens,
                        0,
                        num_tokens,
                        ids[start:end].tobytes() + eos_bytes,
                    )
                )
            yield _sequences_to_batch(completed, next_id)
            next_id += len(completed)
        yield _sequences_to_batch(list(packer.finish()), next_id)

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sorted_texts = sort_partitions(texts, "doc_id", "text").withColumn(
        "partition", spark_partition_id()
    )
    return sorted_texts.mapInArrow(pack_partition, _PIECE_SCHEMA)


def _sequences_to_batch(sequences: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    rows = []
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for piece in sequence:
            rows.append(
                (
                    piece.doc_id,
                    piece.doc_tokens,
                    piece.start,
                    piece.length,
                    sequence_id,
                    offset,
                    piece.ids,
                )
            )
            offset += piece.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_ARROW_SCHEMA)))


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `capacity` and `piece_lengths` marking attention boundaries."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        col("pieces.length").alias("piece_lengths"),
        padded_ids.alias("ids"),
    )
