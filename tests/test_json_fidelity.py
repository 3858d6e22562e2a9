"""Test that all jobs validate JSON consistently and preserve values they do not target. All data is synthetic."""

import hashlib
import json

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import array, col, raise_error, struct, when

from carelens.functions.json import (
    MAX_DEPTH,
    parse_leniently,
    parse_variant,
    rewrite_json,
    parse_failure_reason,
)
from carelens.jobs import JOBS
from carelens.quality import profile
from carelens.sources.catalog import read_published
from tests.support import evaluate_expression, make_df, rows, write_tables

NUMBER_LITERALS = [
    "12345678.0",
    "3.20",
    "1500242400000.0",
    "0.0005",
    "-0",
    "1e400",
    "1234567890.123456789012",
    "9" * 5000,
]
JSON_FRAGMENTS = [
    *'{}[],:" \\',
    '"a"',
    '"a":',
    '{"a":',
    "1.50",
    "-",
    "0",
    "e",
    "7",
    "null",
    '"1.0,"',
    '],"value":[',
    "'",
]


def make_nested_json_array(depth: int) -> str:
    return "[" * depth + "]" * depth


def parse_preserving_number_literals(text: str) -> object:
    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(
        text,
        parse_int=lambda n: ("number", n),
        parse_float=lambda n: ("number", n),
        parse_constant=reject_constant,
    )


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(strategies.randoms(use_true_random=True))
def test_parsing_and_rewriting_fuzzed_json_matches_strict_parser(spark, rng):
    texts = []
    for _ in range(1500):
        text = rng.choice(
            [
                '{"a":1.50,"b":["x\\" 2.0,",-0,{"a":1e2}],"a":2.50}',
                '{"a":0.10}',
                "[1.0, 2]",
            ]
        )
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(JSON_FRAGMENTS)
                + text[position + rng.randrange(2) :]
            )
        texts.append(text)
    result_col = struct(
        rewrite_json(col("x"), {}), parse_leniently(col("x"), "struct<a: string>")
    )
    for text, (rewritten, fields) in zip(
        texts, evaluate_expression(spark, result_col, texts)
    ):
        try:
            expected = parse_preserving_number_literals(text)
        except ValueError:
            assert (rewritten, fields) == (None, None), text
            continue
        assert parse_preserving_number_literals(rewritten) == expected and (
            fields is not None
        ) == isinstance(expected, dict), text
        if fields and isinstance(expected.get("a"), tuple):
            assert ("number", fields["a"]) == expected["a"], text


@pytest.mark.parametrize("neighbour", ["[]", '"of the wrong shape"'])
def test_nested_json_parsed_as_string_preserves_number_literals(spark, neighbour):
    values = ['{"kg":3.20}', "[1.5,2]", '["1.5",{"a":[-0,1e2]}]', "3.20"]
    texts = [
        f'{{"v":[{value}],"m":{{"k":{value}}},"n":{neighbour}}}' for value in values
    ]
    parsed = parse_leniently(
        col("x"), "struct<v: array<string>, m: map<string, string>, n: array<string>>"
    )
    assert evaluate_expression(
        spark, array(parsed["v"][0], parsed["m"]["k"]), texts
    ) == [[value] * 2 for value in values]


def test_failure_reason_distinguishes_parser_limits_from_malformed_json(spark):
    texts = [
        make_nested_json_array(MAX_DEPTH),
        make_nested_json_array(MAX_DEPTH + 1),
        f'{{"{"k" * 60_000}": 1}}',
        "[" * 2000,
        f'"{make_nested_json_array(2000)}" x',
    ]
    reason = when(parse_variant(col("x")).isNull(), parse_failure_reason(col("x")))
    assert evaluate_expression(spark, reason, texts) == [
        None,
        *["beyond_parser_limits"] * 2,
        *["malformed"] * 2,
    ]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    def make_event_json(doc_id: str) -> str:
        answers = ",".join(f'{{"values":[{number}]}}' for number in NUMBER_LITERALS)
        return f'{{"_id":"{doc_id}","eventType":"Vaccination","obs":[{answers}]}}'

    documents = {
        f"n{n}": f'{{"type":"Client","identifiers":{{"ZEIR_ID":{number}}}}}'
        for n, number in enumerate(NUMBER_LITERALS)
    }
    documents |= {
        "misshapen": '{"type":"Client","addresses":5,"identifiers":{"ZEIR_ID":12345678.0}}',
        "repeated": '{"_id":"x","_id":"y","_rev":"9","type":"Event","type":"Client"}',
        "tail": '{"_id":"x","type":"Client"}],"x":[1',
        "deep": f'{{"_id":"x","type":"Deep","n":{"9" * 5000},"a":{make_nested_json_array(1100)}}}',
        "stored": make_event_json("stored"),
    }
    attributes = ",".join(
        f'"k{n}":{number}' for n, number in enumerate(NUMBER_LITERALS)
    )
    bodies = {
        "client": f'{{"attributes":{{"k0":"lost",{attributes}}}}}',
        "event": '{"obs":[{"formSubmissionField":"card","values":["x",12345678.0]}]}',
    }
    messages = [
        ("sync", f'{{"events":[{make_event_json("sent")}]}}'),
        ("sync", '{"events":[{"id":"forged"}]}],"x":[1'),
        (
            "contacts",
            '{"results":[{"uuid":1.0,"blocked":"no","stopped":7},{"blocked":true,"stopped":"true"}]}',
        ),
        ("contacts", '{"results":[]}],"x":[1'),
        ("children", '[]],"x":[1'),
    ]
    return write_tables(
        tmp_path_factory.mktemp("fidelity"),
        doc_store=[{"doc_id": doc_id, "doc": doc} for doc_id, doc in documents.items()],
        core_records=[
            {
                "record_id": n,
                "kind": kind,
                "base_entity_id": "c",
                "unique_id": "12345678",
                "body": body,
            }
            for n, (kind, body) in enumerate(bodies.items())
        ],
        inbox=[
            {"message_id": n, "channel": channel, "body": body}
            for n, (channel, body) in enumerate(messages)
        ],
    )


def test_views_preserve_number_literals_and_use_last_duplicate_key(spark, data_dir):
    expected = [
        ("misshapen", "12345678.0"),
        *[(f"n{n}", number) for n, number in enumerate(NUMBER_LITERALS)],
        ("repeated", None),
    ]
    assert (
        rows(JOBS["client_view"](spark, data_dir), "client_id", "zeir_id") == expected
    )
    assert rows(
        JOBS["constraint_violations"](spark, data_dir).filter("rule LIKE '%document%'"),
        "rule",
        "key_1",
    ) == [
        ("document_beyond_parser_limits", "deep"),
        ("malformed_document", "tail"),
    ]


def test_uploaded_documents_preserve_number_literals(spark, data_dir, tmp_path):
    refreshed = rows(
        JOBS["incremental_view_refresh"](spark, data_dir),
        "event_id",
        "answer_index",
        "value",
    )
    assert refreshed == [
        (doc_id, n, number)
        for doc_id in ("sent", "stored")
        for n, number in enumerate(NUMBER_LITERALS)
    ]
    JOBS["upsert_uploaded_documents"](spark, data_dir, tmp_path)
    stored = dict(rows(read_published(spark, tmp_path, "doc_store"), "doc_id", "doc"))
    assert (
        stored["sent"] == stored["stored"].replace("stored", "sent")
        and "forged" not in stored
    )


def test_hashing_rewrites_duplicate_keys_and_reports_unparseable_documents(
    spark, data_dir, tmp_path
):
    hashed_df = JOBS["hash_document_ids"](spark, data_dir, tmp_path)
    assert rows(hashed_df.filter("doc_id = 'repeated'")) == [
        ("repeated", hashlib.md5(b"y").hexdigest(), "1-version", 3)
    ]
    assert rows(read_published(spark, tmp_path, "unhashed_documents")) == [
        ("deep", "beyond_parser_limits"),
        ("tail", "malformed"),
    ]
    published_text = "".join(
        doc or ""
        for (doc,) in rows(read_published(spark, tmp_path, "hashed_documents"), "doc")
    )
    assert all(f'"ZEIR_ID":{number}}}' in published_text for number in NUMBER_LITERALS)
    assert "Deep" not in published_text and '],"x":[1' in published_text


def test_masking_preserves_number_literals_and_audit_detects_numeric_leaks(
    spark, data_dir
):
    retained_attributes = rows(
        JOBS["mask_client_attributes"](spark, data_dir),
        "attribute",
        "kept_value",
        "json_type",
    )
    assert retained_attributes == [
        (f"k{n}", number, "number") for n, number in enumerate(NUMBER_LITERALS)
    ]
    assert rows(JOBS["masking_leak_audit"](spark, data_dir)) == [
        (1, "card", "unique_id")
    ]


def test_message_parsing_does_not_coerce_booleans_and_rejects_trailing_data(
    spark, data_dir
):
    assert rows(JOBS["stream_contact_status"](spark, data_dir)) == [
        (2, "success", ["1.0", None], [None, True], [None, None]),
        (3, "failure", None, None, None),
    ]
    assert rows(JOBS["stream_child_names"](spark, data_dir)) == [(4, "failure", None)]


def test_profiling_typical_documents_skips_number_preserving_parser(spark, monkeypatch):
    monkeypatch.setattr(
        profile, "parse_variant", lambda text: raise_error(text).cast("variant")
    )
    texts = ['{"type":"Event","a":[3.20,"3.20",7,{}]}'] * 2 + [
        '{"type":null}',
        '{"":[true]}',
        "{}",
        "[1]",
        None,
    ]
    assert rows(
        profile.profile_paths(make_df(spark, [(text,) for text in texts], "doc string"))
    ) == [
        ("", "", "array", 1, 1),
        ("", "[]", "boolean", 1, 1),
        ("", "type", "null", 1, 1),
        ("Event", "a", "array", 2, 2),
        ("Event", "a[]", "number", 4, 2),
        ("Event", "a[]", "object", 2, 2),
        ("Event", "a[]", "string", 2, 2),
        ("Event", "type", "string", 2, 2),
    ]


def test_profiling_recognises_all_number_formats_and_preserves_document_type_literals(
    spark,
):
    numbers = [
        *NUMBER_LITERALS,
        "100.0",
        "0.0",
        "-1E-400",
        "1e99999999999",
        "0." + "0" * 37 + "1",
        "1" + "0" * 37,
        "9" * 39,
    ]
    texts = [f'{{"{key}":{number}}}' for number in numbers for key in ("n", "type")]
    texts += [
        '{"type":[1.50]}',
        '{"type":true}',
        '{"n":01}',
        '{"n":1.}',
        '{"n":1} 2',
        "",
    ]
    assert set(
        rows(
            profile.profile_paths(
                make_df(spark, [(text,) for text in texts], "doc string")
            )
        )
    ) == {
        ("", "n", "number", len(numbers), len(numbers)),
        *[(number, "type", "number", 1, 1) for number in numbers],
        ("[1.50]", "type", "array", 1, 1),
        ("[1.50]", "type[]", "number", 1, 1),
        ("true", "type", "boolean", 1, 1),
    }


def test_paths_are_profiled_to_any_depth(spark, tmp_path):
    depths = {"six": 6, "seven": 7, "beyond": 1100}
    texts = [
        f'{{"type":"{doc_type}","n":{"9" * 5000},"a":0,"a":{make_nested_json_array(depth)}}}'
        for doc_type, depth in depths.items()
    ] * 2
    texts.append(f'{{"type":"broken","a":{make_nested_json_array(1100)},}}')
    data_dir = write_tables(
        tmp_path,
        doc_store=[{"doc_id": str(n), "doc": text} for n, text in enumerate(texts)],
    )
    assert set(rows(JOBS["document_path_profile"](spark, data_dir))) == {
        (doc_type, path, json_type, 2, 2)
        for doc_type, depth in depths.items()
        for path, json_type in [
            ("type", "string"),
            ("n", "number"),
            *[("a" + "[]" * level, "array") for level in range(depth)],
        ]
    }
