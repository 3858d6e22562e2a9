"""Tests for JSON containment search against a recursive reference matcher. Documents are synthetic, some malformed."""

import json
import random
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from carelens.cli import main
from carelens.documents.search import (
    Search,
    find_documents,
    parse_path,
    search_documents,
    store_searchable_documents,
)
from tests.support import get_physical_plan, rows, settings, write_tables

KEYS = ["type", "obs", "a", "A", "x.y", "", 'q"']
SCALARS = [
    "1",
    "1.0",
    "10e-1",
    "-1",
    "0.250",
    "2.5E-1",
    "0",
    "-0.0",
    "1e400",
    "9" * 45,
    "9" * 44 + "8",
    "100",
    "1e2",
]
SCALARS += [
    "true",
    "false",
    "null",
    '"true"',
    '"1"',
    '"1.0"',
    '"\\u00e9"',
    '"é"',
    '""',
    '"{}"',
]


class RawJsonNumber(Decimal):
    def __init__(self, text: str) -> None:
        self.text = text


def parse(text: str) -> object:
    return json.loads(text, parse_int=RawJsonNumber, parse_float=RawJsonNumber)


def generate_random_json(rng: random.Random, depth: int, max_size: int) -> str:
    kind = rng.choice("sooa" if depth else "s")
    size = rng.randint(0, max_size)
    if kind == "s":
        return rng.choice(SCALARS)
    values = [generate_random_json(rng, depth - 1, max_size) for _ in range(size)]
    if kind == "a":
        return f"[{', '.join(values)}]"
    return (
        "{"
        + ",".join(f"{json.dumps(rng.choice(KEYS))}: {value}" for value in values)
        + "}"
    )


def contains(value: object, pattern: object) -> bool:
    if type(value) is not type(pattern):
        return False
    if isinstance(pattern, dict):
        return all(
            key in value and contains(value[key], subpattern)
            for key, subpattern in pattern.items()
        )
    if isinstance(pattern, list):
        return all(
            any(contains(element, subpattern) for element in value)
            for subpattern in pattern
        )
    return value == pattern


def build_searchable_documents(spark, base_dir, json_strings: list[str | None]):
    documents = [
        {"doc_id": str(index), "doc": text} for index, text in enumerate(json_strings)
    ]
    return store_searchable_documents(
        spark, write_tables(base_dir, doc_store=documents), base_dir / "out"
    )


def test_search_agrees_with_reference_matcher_on_random_patterns(spark, tmp_path):
    rng = random.Random(3)
    json_strings = [generate_random_json(rng, 3, 5) for _ in range(1500)]
    patterns = {
        *SCALARS,
        *(generate_random_json(rng, 3, 2) for _ in range(70)),
        *(f'{{"type":{scalar}}}' for scalar in SCALARS),
    }
    matches_df = find_documents(
        build_searchable_documents(spark, tmp_path, json_strings),
        [Search(pattern, [pattern]) for pattern in patterns],
    )
    documents = list(map(parse, json_strings))
    expected = [
        (query, str(n))
        for query in patterns
        for n, doc in enumerate(documents)
        if contains(doc, parse(query))
    ]
    assert (
        rows(matches_df, "search", "doc_id") == sorted(expected)
        and len(dict(expected)) > 50
    )


def test_path_extraction_preserves_number_formatting(spark, tmp_path):
    text = '{"type":"old","type":"T","obs":[{"v":[3.20,null]}],"new":{"a.b":1e2,"n":-0,"s":"x"}}'
    expected_by_path = {
        "type": "T",
        "obs[0].v[0]": "3.20",
        "obs[0].v[1]": None,
        "obs[0]": '{"v":[3.20,null]}',
        "obs.v": None,
        'new["a.b"]': "1e2",
        "new.s[0]": None,
        "": '{"new":{"a.b":1e2,"n":-0,"s":"x"},"obs":[{"v":[3.20,null]}],"type":"T"}',
    }
    searchable = build_searchable_documents(
        spark,
        tmp_path,
        [text, text[:-1], text + ",", text.replace('"x"', '"x",'), None, ""],
    )
    matches_df = find_documents(
        searchable,
        [Search(path, ['{"type":"old"}', "{}"], path) for path in expected_by_path],
    )
    assert rows(matches_df) == sorted(
        (path, "0", value) for path, value in expected_by_path.items()
    )
    assert (
        rows(find_documents(searchable, [Search("replaced", ['{"type":"old"}'])])) == []
    )


@pytest.mark.parametrize(
    "patterns", [['{"a":1,}'], ["{'a':1}"], ['{"a":NaN}'], ["{} {}"], [""], [], "{}"]
)
def test_rejects_malformed_pattern(patterns):
    with pytest.raises(ValueError):
        Search("bad", patterns)


@pytest.mark.parametrize("path", ["a..b", ".a", "a[", "a[-1]", "a[0]b", "a."])
def test_rejects_malformed_path(path):
    with pytest.raises(ValueError):
        parse_path(path)


def test_search_on_shredded_fields_prunes_unused_columns(spark, sample_dir, tmp_path):
    store_searchable_documents(spark, sample_dir, tmp_path)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        death_search = Search(
            "deaths", ['{"type":"Event","eventType":"Death"}'], "providerId"
        )
        matches_df = search_documents(spark, tmp_path, searches=[death_search])
        scanned_columns = set(
            re.findall(
                r"([A-Za-z_]+):",
                get_physical_plan(matches_df)
                .partition("ReadSchema: ")[2]
                .splitlines()[0],
            )
        )
    assert matches_df.count() > 0 and scanned_columns == {
        "doc_id",
        "type",
        "eventType",
        "providerId",
    }

    row_group = pq.read_metadata(next(tmp_path.rglob("part-*"))).row_group(0)
    sizes = {
        row_group.column(n).path_in_schema: row_group.column(n).total_compressed_size
        for n in range(row_group.num_columns)
    }
    assert "identifiers.typed_value.MRS_UUID.typed_value" in sizes
    scanned_bytes = sum(
        size
        for path, size in sizes.items()
        if path.split(".")[0] in scanned_columns - {"doc_id"}
    )
    assert scanned_bytes < sum(sizes.values()) / 20


def test_reads_searches_from_file(spark, tmp_path, capsys):
    build_searchable_documents(spark, tmp_path, ['{"ratio":0.50}', '{"ratio":"0.5"}'])
    (tmp_path / "searches").write_text(
        json.dumps([{"name": "half", "patterns": ['{"ratio":0.5}'], "show": "ratio"}])
    )
    main(
        [
            "search_documents",
            str(tmp_path / "out"),
            "--search-file",
            str(tmp_path / "searches"),
        ]
    )
    assert re.findall(r"half\| *(\d)\| *([\d.]+)", capsys.readouterr().out) == [
        ("0", "0.50")
    ]
