"""Test byte-level and word-level substring deduplication against a brute-force reference."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from carelens.llm import queries
from carelens.llm.arrays import mix64
from carelens.llm.crosscheck import REPEATED_BYTES_SQL, REPEATED_WORDS_SQL
from carelens.llm.substring_dedup import Block, hash_window_cores, remove_repeated_words
from carelens.llm.suffix_dedup import (
    PrefixFreeParser,
    corpus_suffix_array,
    remove_repeated_bytes,
)
from carelens.llm.words import split_words
from carelens.sources.catalog import ensure_working_schema
from carelens.sources.storage import list_children, shared_root, stage_scope
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    TINY_SHARDS,
    assert_equals_corpus_sql,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)
from tests.support import make_df, get_physical_plan, records


def make_edge_case_corpus() -> list[tuple[int | None, str | None]]:
    """Generate rows with shared substrings near the length thresholds, runs, a frequent passage and edge-case IDs."""
    rng = random.Random(1)
    source = generate_text(0, 400)
    passage = generate_text(1, 16)
    texts = [
        source,
        source,
        "",
        None,
        "a" * 300,
        "a" * 60 + "b",
        "ab " * 90,
        "x " + "ab " * 14,
        "\0" * 70,
        "\0" * 50,
    ]
    for seed in range(60):
        start = rng.randrange(len(source))
        texts.append(
            f"{generate_text(seed + 2, 3)}{source[start : start + 30 + 2 * seed]}\t{generate_text(seed + 99, 2)}"
        )
    texts += [
        f"{generate_text(seed, 2)} {passage}\n{generate_text(seed + 1, 2)}"
        for seed in range(200, 270)
    ]
    doc_ids = rng.sample(range(-50, 500), len(texts))
    duplicate_text = generate_text(7, 30)
    edge_cases = [
        (None, source),
        (None, duplicate_text),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, f"{source[:200]} {duplicate_text}"),
    ]
    return [
        *zip(doc_ids, texts),
        *edge_cases,
        (2**63 - 1, duplicate_text),
        (-(2**63), passage),
    ]


def removed_by_brute_force(
    sequences: list[tuple[int | None, bytes | tuple]], width: int
) -> list[list[bool]]:
    doc_ids_by_window = defaultdict(list)
    for doc_id, items in sequences:
        for start in range(len(items) - width + 1):
            doc_ids_by_window[items[start : start + width]] += (
                [] if doc_id is None else [doc_id]
            )
    removal_masks = [[False] * len(items) for _, items in sequences]
    for mask, (doc_id, items) in zip(removal_masks, sequences):
        for start in range(len(items) - width + 1):
            if (
                doc_id is not None
                and min(doc_ids_by_window[items[start : start + width]]) < doc_id
            ):
                mask[start : start + width] = [True] * width
    return removal_masks


@pytest.mark.parametrize("min_bytes", [50, 9])
def test_byte_deduplication_matches_brute_force(spark, min_bytes):
    actual = records(
        remove_repeated_bytes(
            make_df(spark, make_edge_case_corpus(), DOCUMENTS_SCHEMA),
            min_bytes,
            TINY_SHARDS,
        )
    )
    texts = [(row["doc_id"], (row["text"] or "").encode()) for row in actual]
    assert len(actual) == len(make_edge_case_corpus())
    for row, (_, data), mask in zip(
        actual, texts, removed_by_brute_force(texts, min_bytes)
    ):
        assert row["kept_bytes"] == bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        boundaries = np.flatnonzero(np.diff([False, *mask, False])).tolist()
        assert [
            boundary for span in row["removed_spans"] for boundary in span.values()
        ] == boundaries


@pytest.mark.parametrize("min_words", [13, 2])
def test_word_deduplication_matches_brute_force(spark, min_words):
    actual = records(
        remove_repeated_words(
            make_df(spark, make_edge_case_corpus(), DOCUMENTS_SCHEMA),
            min_words,
            TINY_SHARDS,
        )
    )
    texts = [
        (row["doc_id"], tuple((row["text"] or "").encode().split())) for row in actual
    ]
    assert len(actual) == len(make_edge_case_corpus())
    for row, (_, words), mask in zip(
        actual, texts, removed_by_brute_force(texts, min_words)
    ):
        assert row["kept_text"].encode().split() == [
            word for word, is_removed in zip(words, mask) if not is_removed
        ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_removes_long_duplicate_as_single_span(spark, remove):
    text = generate_text(3, 250_000)
    spans = collect_sorted_by_id(
        remove(make_documents(spark, [text, f"# {text}"])), "removed_spans"
    )
    assert spans == [[], [{"start": 2, "end": 2 + len(text.encode())}]]


def test_dictionary_encoding_shuffles_keys_once_and_never_shuffles_blocks(
    spark, written_plans, monkeypatch
):
    original_insert = DataFrameWriter.insertInto

    def capture_plan_and_insert(writer, table_name):
        written_plans.append(get_physical_plan(writer._df))
        original_insert(writer, table_name)

    monkeypatch.setattr(DataFrameWriter, "insertInto", capture_plan_and_insert)
    text = generate_text(1, 40)
    expected = [
        (1, text, text),
        (2, text, ""),
        (2, text, ""),
        (None, text, text),
        (3, None, ""),
        (4, "", ""),
    ]
    deduplicated_df = remove_repeated_words(
        make_df(spark, [row[:2] for row in expected], DOCUMENTS_SCHEMA)
    )
    assert sorted(
        map(tuple, deduplicated_df.drop("removed_spans").collect()), key=repr
    ) == sorted(expected, key=repr)

    split_plans = [
        plan.split("FlatMapCoGroupsInArrow")
        for plan in written_plans
        if "FlatMapCoGroupsInArrow" in plan
    ]
    assert [upstream.count("Exchange") for _, upstream in split_plans] == [0] * 5
    assert [
        len(re.findall("Exchange.*spelling", downstream))
        for downstream, _ in split_plans
    ] == [1, 1, 1, 1, 0]


def test_dictionary_encoding_cleans_up_tables_and_directories_on_empty_input(spark):
    def list_tables_and_paths() -> tuple[list, list]:
        return spark.sql(
            f"SHOW TABLES IN {ensure_working_schema(spark)}"
        ).collect(), list_children(spark, shared_root(spark))

    before = list_tables_and_paths()
    with stage_scope():
        assert remove_repeated_words(make_df(spark, [], DOCUMENTS_SCHEMA)).isEmpty()
    assert list_tables_and_paths() == before


def to_record_batch(texts: list[bytes]) -> pa.RecordBatch:
    row_ids = list(range(len(texts)))
    return pa.record_batch(
        {
            "row_key": row_ids,
            "doc_id": row_ids,
            "offset": [0] * len(texts),
            "text": texts,
        }
    )


def collect_occurrences(
    texts: list[bytes], parser: PrefixFreeParser, hot_triggers=()
) -> np.ndarray:
    return np.concatenate(
        list(
            parser.occurrences(
                to_record_batch(texts), np.array(hot_triggers, np.uint64)
            )
        )
    )


def test_suffix_array_from_dictionary_and_parse_sorts_all_suffixes():
    rng = random.Random(2)
    parser = PrefixFreeParser(20)
    texts = [
        b"".join(rng.choices([b"abcabc", b"abd", b"\0", b"\xff\xfe"], k=150))
        for _ in range(6)
    ]
    occurrences = collect_occurrences(texts, parser)
    seen = []
    for offset_from_end, order, differs in corpus_suffix_array(
        occurrences["spelling"], parser
    ):
        positions = [
            (
                int(occurrence["doc_id"]),
                int(occurrence["start"] + occurrence["spelling"][-1] - offset_from_end),
            )
            for occurrence in occurrences[order]
        ]
        suffixes = [
            texts[doc_id][start : start + parser.depth] for doc_id, start in positions
        ]
        assert suffixes == sorted(suffixes)
        assert differs.tolist() == [
            current != previous
            for current, previous in zip(suffixes, [None, *suffixes])
        ]
        seen += positions
    assert sorted(seen) == [
        (doc_id, start)
        for doc_id, text in enumerate(texts)
        for start in range(len(text) - 19)
    ]


def test_phrases_with_hot_trigger_are_spread_across_routing_keys():
    parser = PrefixFreeParser(50)
    shared = generate_text(5, 20).encode()[:49]
    texts = [
        b"%s%04d%s%04d" % (b"." * 40, index, shared, index) for index in range(300)
    ]
    anchor_hashes, counts = np.unique(
        np.concatenate(list(parser.anchors(to_record_batch(texts))))["name"],
        return_counts=True,
    )

    def get_max_phrases_per_route(hot_triggers) -> int:
        phrases_by_route = defaultdict(set)
        for occurrence in collect_occurrences(texts, parser, hot_triggers):
            phrases_by_route[occurrence["route"]].add(occurrence["spelling"].tobytes())
        return max(map(len, phrases_by_route.values()))

    assert get_max_phrases_per_route([]) >= 300
    assert get_max_phrases_per_route(anchor_hashes[counts > 1]) == 1


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 1000])
def test_window_core_hash_is_independent_of_context(vocabulary):
    rng = np.random.default_rng(vocabulary)
    windows = rng.integers(vocabulary, size=(300, 13))
    sequences = [
        np.hstack([rng.integers(vocabulary, size=(300, 7)), windows]).ravel()
        for _ in range(4)
    ]
    core_hashes = [
        hash_window_cores(mix64(words), np.arange(7, len(words), 20), 13).tolist()
        for words in sequences
    ]
    assert all(hashes == core_hashes[0] for hashes in core_hashes)


def test_dictionary_resolves_word_hash_collisions(spark):
    colliding_words = ["aaaaaaaabbbbbbbb", "qlkcdcxnWWd9Sr4^"]
    assert len(set(split_words(pa.array(colliding_words)).names)) == 1
    texts = [
        f"{generate_text(1, 6)} {word} {generate_text(2, 6)}"
        for word in (*colliding_words, colliding_words[0])
    ]
    assert collect_sorted_by_id(
        remove_repeated_words(make_documents(spark, texts)), "kept_text"
    ) == [*texts[:2], ""]


@pytest.mark.parametrize("vocabulary", ["a", "ab", "abc"])
@pytest.mark.parametrize("steps", [1, 4, 7, 20])
def test_signatures_match_iff_windows_are_equal(vocabulary, steps):
    words = random.Random(steps).choices(vocabulary, k=6000)
    regions = pa.table(to_record_batch([" ".join(words).encode()])).append_column(
        "block", [[0]]
    )
    mapping_table = pa.table(
        {
            "renamed": pa.array(
                [], pa.list_(pa.struct({"proposed": pa.int64(), "name": pa.int64()}))
            )
        }
    )
    block = Block(regions, mapping_table, steps)
    signatures = map(bytes, block.windows(13)["name"])
    texts = ["".join(words[start : start + 13]) for start in range(5988)]
    pairs = set(zip(signatures, texts, strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(texts))
    assert steps == 1 or len(block.levels[-1].names) < len(words) * 0.7


@pytest.mark.parametrize("vocabulary", [["a"], ["a", "2"], ["a", "b", "a2"]])
def test_signatures_match_across_blocks_when_run_and_symbol_ids_are_requested_together(
    vocabulary,
):
    texts = [
        random.Random(seed).choices(vocabulary, k=1500 + seed) for seed in range(3)
    ]
    mapping_type = pa.struct({"proposed": pa.int64(), "name": pa.int64()})
    id_mappings = []

    def build_blocks(steps: int) -> list[Block]:
        mapping_table = pa.table(
            {"renamed": pa.array([id_mappings], pa.list_(mapping_type))}
        )
        regions = [
            pa.table(to_record_batch([" ".join(words).encode()])) for words in texts
        ]
        return [
            Block(region.append_column("block", [[block_id]]), mapping_table, steps)
            for block_id, region in enumerate(regions)
        ]

    for step in range(0, 7, 2):
        ids_by_key = {}
        for request in pa.concat_tables(
            block.requests() for block in build_blocks(step)
        ).to_pylist():
            id_mappings.append(
                (
                    request["proposed"],
                    ids_by_key.setdefault(request["spelling"], request["proposed"]),
                )
            )
    signatures = [
        bytes(signature)
        for block in build_blocks(7)
        for signature in block.windows(13)["name"]
    ]
    windows = [
        tuple(words[start : start + 13])
        for words in texts
        for start in range(len(words) - 12)
    ]
    assert (
        len(set(zip(signatures, windows, strict=True)))
        == len(set(signatures))
        == len(set(windows))
    )


def test_adjacent_windows_share_core_hashes():
    assert (
        len(
            set(
                hash_window_cores(
                    mix64(np.arange(10_012)), np.arange(10_000), 13
                ).tolist()
            )
        )
        < 6_500
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_bytes, REPEATED_BYTES_SQL),
        (queries.repeated_words, REPEATED_WORDS_SQL),
    ],
    ids=["bytes", "words"],
)
def test_queries_match_reference_sql(spark, extracts, query, sql):
    data_dir = str(extracts / "sf0.001")
    assert_equals_corpus_sql(query(spark, data_dir), data_dir, "documents", sql)
