"""Test every document operator on nulls, duplicates, very long texts, column name collisions and empty tables."""

from collections import Counter

import pytest

from carelens.llm.decontamination import flag_contamination
from carelens.llm.fingerprints import add_fingerprints, build_lexicon
from carelens.llm.language import fit_languages, identify_language
from carelens.llm.near_dedup import classify_near_duplicates
from carelens.llm.packing import pack_documents
from carelens.llm.secret_scan import find_secrets
from carelens.llm.substring_dedup import remove_repeated_words
from carelens.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA, SHARED_TEXT
from tests.support import make_df, get_physical_plan, records, rows


def contamination(docs):
    return flag_contamination(
        docs,
        make_df(docs.sparkSession, [(None, SHARED_TEXT)], "item_id int, text string"),
    )


# Values are (operator, output column, labels of the edge-case rows where that column should be truthy).
OPERATORS = {
    "decontamination": (contamination, "contaminated", {"first", "repeated", "no id"}),
    "fingerprints": (
        lambda docs: add_fingerprints(docs, build_lexicon(docs)),
        "fingerprint",
        {row[3] for row in EDGE_CASE_ROWS},
    ),
    "language": (
        lambda docs: identify_language(docs, fit_languages(docs)),
        "score",
        {"first", "repeated", "same id", "no id", "long"},
    ),
    "near duplicates": (
        classify_near_duplicates,
        "is_duplicate",
        {"repeated", "no id", "empty", None},
    ),
    "repeated bytes": (remove_repeated_bytes, "removed_spans", {"repeated"}),
    "repeated words": (remove_repeated_words, "removed_spans", {"repeated"}),
    "secrets": (find_secrets, "secrets", {"long"}),
}
BUILT_IN_ONLY = ("decontamination", "fingerprints")


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_returns_expected_results(
    spark, written_plans, name
):
    operator, column, expected = OPERATORS[name]
    docs = make_df(spark, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA)
    result_df = operator(docs)
    actual = records(result_df)

    passthrough_indices = [
        index for index, name in enumerate(docs.columns) if name != "score"
    ]
    assert Counter(
        tuple(row[docs.columns[index]] for index in passthrough_indices)
        for row in actual
    ) == Counter(
        tuple(row[index] for index in passthrough_indices) for row in EDGE_CASE_ROWS
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {row["source"] for row in actual if row[column]} == expected
    if name in BUILT_IN_ONLY:
        assert not any(
            keyword in plan
            for plan in [*written_plans, get_physical_plan(result_df)]
            for keyword in ("Python", "InArrow", "Pandas")
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, column, _ = OPERATORS[name]
    assert rows(operator(make_df(spark, [], EDGE_CASE_SCHEMA)), column) == []


def test_packs_each_edge_case_row_exactly_once(spark):
    pieces = records(pack_documents(make_df(spark, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA)))
    first_pieces = [piece for piece in pieces if piece["start"] == 0]
    assert Counter(piece["doc_id"] for piece in first_pieces) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert sum(piece["length"] for piece in pieces) == sum(
        piece["doc_tokens"] for piece in first_pieces
    )
    assert rows(pack_documents(make_df(spark, [], EDGE_CASE_SCHEMA))) == []
