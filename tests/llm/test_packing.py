import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from carelens.llm import queries
from carelens.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from carelens.llm.tokens import WordwiseTokenizer, read_tokenizer, splits_at_words
from tests.llm.support import make_documents, generate_text
from tests.support import get_physical_plan, read_rows, records

FRAGMENTS = [
    *" \n\t\r.,'\x1c\x85\xa0\u2003",
    *"aéßàíж×漢😀",
    "  ",
    "The",
    "'s",
    "12",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def wordwise() -> WordwiseTokenizer:
    return WordwiseTokenizer(read_tokenizer(), by_words=True)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_wordwise_token_ids_match_reference_tokenizer(tokenizer, wordwise, texts):
    token_ids, offsets = wordwise.encode(pa.array(texts, pa.string()))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_wordwise_tokenization_requires_plain_byte_level_tokenizer():
    assert splits_at_words(read_tokenizer())
    assert not splits_at_words(
        read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    )


def test_each_placement_minimises_sum_of_squares():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(capacity=30, max_open=10**6, min_piece=1)
    for _ in range(2000):
        length = rng.randint(9, 30)

        def compute_placement_cost(level: int) -> int:
            counts = packer.counts.copy()
            counts[level] -= 1
            counts[level + length] += 1
            return int((counts[1:-1] ** 2).sum())

        candidate_levels = [
            level for level in range(31 - length) if level == 0 or packer.counts[level]
        ]
        assert packer.best_level(length) == min(
            candidate_levels, key=lambda level: (compute_placement_cost(level), -level)
        )
        list(packer.add(Piece(0, length, 0, length, bytes(4 * length))))


def assert_contiguous(
    pieces: list[dict], group_col: str, offset_col: str
) -> dict[int, int]:
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert (
            piece[offset_col] == end_offsets[piece[group_col]] and piece["length"] > 0
        )
        end_offsets[piece[group_col]] += piece["length"]
    return end_offsets


def test_packs_all_sample_tokens_with_low_padding(spark, sample_dir, tokenizer):
    documents = read_rows(sample_dir, "documents")
    encodings = tokenizer.encode_batch(
        [row["text"] for row in documents], add_special_tokens=False
    )
    tokens_by_doc = {
        row["doc_id"]: np.array([*encoding.ids, 1], "<u4")
        for row, encoding in zip(documents, encodings)
    }
    pieces = records(queries.packed_pieces(spark, sample_dir))

    assert assert_contiguous(pieces, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            tokens_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
        assert piece["doc_tokens"] == len(tokens_by_doc[piece["doc_id"]])
    unpadded_lengths = assert_contiguous(pieces, "sequence_id", "offset").values()
    assert max(unpadded_lengths) <= 2048 and sum(unpadded_lengths) > 0.98 * 2048 * len(
        unpadded_lengths
    )


def test_documents_round_trip_through_assembled_sequences(spark, tokenizer):
    texts = [generate_text(seed, seed % 17) for seed in range(150)] + [
        generate_text(0, 3000),
        None,
    ]
    pieces_df = pack_documents(
        make_documents(spark, texts), capacity=64, min_piece=3, max_open=5
    )
    assert "Exchange" not in get_physical_plan(pieces_df)
    sequences = {
        row["sequence_id"]: row
        for row in records(assemble_sequences(pieces_df, capacity=64, pad_id=70_000))
    }

    tokens_by_doc = defaultdict(list)
    for piece in sorted(records(pieces_df), key=lambda piece: piece["start"]):
        token_ids = np.frombuffer(
            sequences[piece["sequence_id"]]["ids"], "<u4"
        ).tolist()
        tokens_by_doc[piece["doc_id"]] += token_ids[piece["offset"] :][
            : piece["length"]
        ]
    assert [
        tokenizer.decode(tokens_by_doc[doc_id][:-1]) for doc_id in range(len(texts))
    ] == [text or "" for text in texts]
    for row in sequences.values():
        unpadded_length = sum(row["piece_lengths"])
        assert np.frombuffer(row["ids"], "<u4")[unpadded_length:].tolist() == [
            70_000
        ] * (64 - unpadded_length)
