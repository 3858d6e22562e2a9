import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from carelens.llm.tokens import read_tokenizer
from carelens.sources.catalog import read_published
from tests.llm.support import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA, generate_text
from tests.support import make_arrow_table, make_df, records, rows

LEAKED_TEXT = generate_text(50, 30)


def write_corpus(data_dir, documents: list[tuple]) -> str:
    columns = make_arrow_table([], EDGE_CASE_SCHEMA).column_names
    pq.write_table(
        make_arrow_table(
            [dict(zip(columns, row)) for row in documents], EDGE_CASE_SCHEMA
        ),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(
            [{"item_id": 0, "text": LEAKED_TEXT}], "item_id bigint, text string"
        ),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list[dict]]:
    """Return each stage's output for the edge-case rows and a few injected cases. The access key is fake."""
    injected_rows = [
        (10, generate_text(10, 300), "xx", "original"),
        (11, generate_text(10, 300) + " and more", "xx", "near copy"),
        (12, f"{generate_text(12, 100)} {LEAKED_TEXT}", "xx", "leak"),
        (13, f"{generate_text(13, 100)} AKIA0123456789AB end", None, "key"),
        (14, "совсем другой язык", None, "foreign"),
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    corpus_pipeline.run(
        spark,
        write_corpus(data_dir, [*EDGE_CASE_ROWS, *injected_rows]),
        data_dir / "out",
    )
    return {
        name: records(read_published(spark, data_dir / "out", name))
        for name, _ in corpus_pipeline.STAGES
    }


def test_each_stage_drops_expected_rows_and_preserves_columns(stages):
    retained_sources = ["first", "same id", "long", "original", "key"]
    expected = {
        "language_id": [
            *retained_sources,
            "leak",
            "repeated",
            "repeated",
            "no id",
            "near copy",
        ],
        "near_dedup": [*retained_sources, "leak"],
        "decontamination": retained_sources,
        "secret_scan": retained_sources,
    }
    for name, sources in expected.items():
        assert sorted(row["source"] for row in stages[name]) == sorted(sources)
        assert (
            list(stages[name][0]) == make_arrow_table([], EDGE_CASE_SCHEMA).column_names
        )


def test_packing_uses_masked_text(stages):
    (masked_row,) = [row for row in stages["secret_scan"] if row["source"] == "key"]
    assert (masked_row["text"], masked_row["n_chars"]) == (
        f"{generate_text(13, 100)} [SECRET] end",
        len(masked_row["text"]),
    )
    pieces = sorted(
        (piece["start"], piece["ids"])
        for piece in stages["packing"]
        if piece["doc_id"] == 13
    )
    token_ids = np.frombuffer(
        b"".join(token_bytes for _, token_bytes in pieces), "<u4"
    ).tolist()
    assert (
        Tokenizer.from_str(read_tokenizer()).decode(token_ids[:-1])
        == masked_row["text"]
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(tmp_path, []))) == []


ALL_EDGE_CASE_LABELS = [row[3] or "" for row in EDGE_CASE_ROWS]
LABELS_WITH_LETTERS = ["first", "repeated", "repeated", "same id", "no id", "long"]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", LABELS_WITH_LETTERS),
        ("near_dedup", ["first", "same id", "no text", "long"]),
        ("decontamination", ALL_EDGE_CASE_LABELS),
        ("secret_scan", ALL_EDGE_CASE_LABELS),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept):
    docs = make_df(spark, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA)
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_corpus(tmp_path, [])
    )
    assert result_df.columns == docs.columns and sorted(
        row["source"] or "" for row in records(result_df)
    ) == sorted(kept)


def test_packing_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, make_df(spark, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA), str(tmp_path)
    )
    assert pieces_df.filter("start = 0").count() == len(EDGE_CASE_ROWS)


def test_language_filter_retains_unlabelled_corpus(spark, tmp_path):
    docs = make_df(
        spark, [(*row[:2], None, *row[3:]) for row in EDGE_CASE_ROWS], EDGE_CASE_SCHEMA
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert sorted(row["source"] for row in records(filtered_df)) == sorted(
        LABELS_WITH_LETTERS
    )
