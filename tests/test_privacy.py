"""Tests for what masking must preserve and what it must replace. All secrets are dummy test values."""

import json
import re
from datetime import datetime, timedelta
from hashlib import md5

import pytest
from pyspark.sql.functions import lit

from carelens.operators.checks import KeyViolationError
from carelens.privacy import audit, database
from carelens.privacy.clients import mask_client_attributes, mask_clients
from carelens.privacy.document_ids import hash_document_ids
from carelens.privacy.mapping import client_id_mapping
from carelens.privacy.remapping import remap_client_references
from carelens.sources.catalog import read_published
from carelens.sources.tables import read_table
from tests.support import (
    UUID4_PATTERN,
    assert_matches_expected_sql,
    snapshot_files,
    make_df,
    read_rows,
    records,
    rows,
    write_tables,
)

SECRET = "made-up-secret"
MALFORMED = object()
ATTRIBUTE_PATTERNS = {
    "Child_Register_Card_Number": r"[1-9]\d{7}",
    "Child_Birth_Certificate": r"[1-9]\d{4}",
    "Father_NRC_Number": r"[1-9]\d{8}",
    "NRC_Number": r"[1-9]\d{8}",
    "CHW_Phone_Number": r"0[1-9]\d{7}",
    "Patient Image": UUID4_PATTERN,
    "Home_Facility": UUID4_PATTERN,
    "CHW_Name": UUID4_PATTERN,
}


def parse(body: str | None):
    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return MALFORMED


def find_parent_container(value, *path):
    """Return the dict or list containing the last path segment, or None if the path does not exist."""
    container = None
    for key in path:
        if not (
            isinstance(value, dict)
            and key in value
            or isinstance(value, list)
            and key in range(len(value))
        ):
            return None
        container, value = value, value[key]
    return container


def canonicalize_json(value) -> str:
    """Serialize to JSON with sorted keys and normalized numbers, keeping `true` distinct from `1`."""
    return json.dumps(json.loads(json.dumps(value), parse_int=float), sort_keys=True)


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def copy(request, spark, tmp_path_factory):
    """Return the input directory, the output directory and the (original, masked) record pairs."""
    data_dir = request.getfixturevalue(request.param)
    output_dir = tmp_path_factory.mktemp("copy")
    after = records(
        database.pseudonymise_database(spark, data_dir, output_dir, SECRET).orderBy(
            "record_id"
        )
    )
    before = sorted(
        read_rows(data_dir, "core_records"), key=lambda record: record["record_id"]
    )
    assert [(row["record_id"], row["kind"]) for row in after] == [
        (row["record_id"], row["kind"]) for row in before
    ]
    return data_dir, output_dir, list(zip(before, after))


def build_entity_id_mapping(pairs) -> dict:
    clients = [
        (old, new)
        for old, new in pairs
        if old["kind"] == "client" and old["base_entity_id"] is not None
    ]
    return {old["base_entity_id"]: new["base_entity_id"] for old, new in clients}


def test_ids_are_replaced_one_to_one_and_preserve_referential_integrity(copy):
    _, _, pairs = copy
    mapping = build_entity_id_mapping(pairs)
    assert len({*mapping, *mapping.values()}) == 2 * len(mapping)
    assert all(re.fullmatch(UUID4_PATTERN, new_id) for new_id in mapping.values())
    for old, new in pairs:
        assert new["base_entity_id"] == mapping.get(
            old["base_entity_id"], old["base_entity_id"]
        )
        assert new["relational_id"] == mapping.get(old["relational_id"])


def test_masked_client_identities_are_consistent_valid_and_unique(copy):
    data_dir, _, pairs = copy
    name_pool = {row["name"] for row in read_rows(data_dir, "name_pool")} - {None}
    identities = {}
    for old, new in pairs:
        if old["kind"] == "client":
            identity = [
                new[name]
                for name in (
                    "unique_id",
                    "mrs_uuid",
                    "first_name",
                    "last_name",
                    "birth_date",
                )
            ]
            entity_key = (
                old["record_id"]
                if old["base_entity_id"] is None
                else old["base_entity_id"]
            )
            assert identities.setdefault(entity_key, identity) == identity
    for unique_id, uuid, first_name, last_name, birth_date in identities.values():
        assert re.fullmatch(r"[1-9]\d{7}", unique_id) and re.fullmatch(
            UUID4_PATTERN, uuid
        )
        assert {first_name, last_name} <= name_pool
        birth_offset = datetime.strptime(
            birth_date, "%Y-%m-%dT%H:%M:%S.%fZ"
        ) - datetime(2014, 1, 10)
        assert timedelta(0) <= birth_offset < timedelta(1546)
    assert len({identity[0] for identity in identities.values()}) == len(identities)


def test_client_bodies_change_only_at_masked_paths(copy):
    for old, new in copy[2]:
        expected = parse(old["body"])
        masked = parse(new["body"])
        if old["kind"] != "client":
            continue
        if expected is MALFORMED:
            assert new["body"] is None
            continue
        for *path, column in [
            ("baseEntityId", "base_entity_id"),
            ("firstName", "first_name"),
            ("lastName", "last_name"),
            ("birthdate", "birth_date"),
            ("identifiers", "ZEIR_ID", "unique_id"),
            ("identifiers", "M_ZEIR_ID", "unique_id"),
            ("identifiers", "MRS_UUID", "mrs_uuid"),
            ("relationships", "mother", 0, "relational_id"),
        ]:
            if container := find_parent_container(expected, *path):
                container[path[-1]] = new[column]
        patterns = {("middleName",): r"\S.*"} | {
            ("attributes", name): regex for name, regex in ATTRIBUTE_PATTERNS.items()
        }
        for path, regex in patterns.items():
            if container := find_parent_container(expected, *path):
                container[path[-1]] = find_parent_container(masked, *path)[path[-1]]
                assert re.fullmatch(regex, container[path[-1]])
        assert canonicalize_json(masked) == canonicalize_json(expected)


def test_non_client_bodies_change_only_at_client_reference(copy):
    mapping = build_entity_id_mapping(copy[2])
    for old, new in copy[2]:
        expected = parse(old["body"])
        key = "entityId" if old["kind"] == "alert" else "baseEntityId"
        if old["kind"] == "client":
            continue
        if old["base_entity_id"] not in mapping:
            assert new == old
        elif expected is MALFORMED:
            assert new["body"] is None
        else:
            (find_parent_container(expected, key) or {})[key] = new["base_entity_id"]
            assert canonicalize_json(parse(new["body"])) == canonicalize_json(expected)


def test_output_lists_malformed_bodies_and_excludes_id_mapping(spark, copy):
    _, output_dir, pairs = copy
    tables = {
        "client",
        "event",
        "action",
        "alert",
        "media",
        "other",
        "malformed_bodies",
    }
    assert {
        name.split("/")[0]
        for name, (_, data) in snapshot_files(output_dir).items()
        if data
    } == tables
    malformed = [
        (old["record_id"],)
        for old, _ in pairs
        if old["body"] is not None and parse(old["body"]) is MALFORMED
    ]
    assert (
        rows(read_published(spark, output_dir, "malformed_bodies"), "record_id")
        == malformed
    )


def test_masking_depends_on_secret_but_not_row_order_or_name_pool_format(
    spark, odd_dir, tmp_path
):
    names = [row["name"] for row in read_rows(odd_dir, "name_pool") if row["name"]]
    (tmp_path / "names.csv").write_text("\n".join(["name", *reversed(names)]))
    reordered_dir = write_tables(
        tmp_path / "in", core_records=read_rows(odd_dir, "core_records")[::-1]
    )
    masked_df = mask_clients(spark, odd_dir, secret=SECRET)
    assert rows(
        mask_clients(
            spark, reordered_dir, secret=SECRET, name_file=tmp_path / "names.csv"
        )
    ) == rows(masked_df)

    mapping = rows(
        client_id_mapping(spark, odd_dir, secret=SECRET),
        "original_id",
        "generated_id",
        "unique_id",
    )
    alt_mapping = rows(
        client_id_mapping(spark, odd_dir, secret="another"),
        "original_id",
        "generated_id",
        "unique_id",
    )
    assert {row[1:] for row in mapping} == set(
        rows(masked_df.dropna(subset=["base_entity_id"]), "base_entity_id", "unique_id")
    )
    assert all(
        row[1] != alt_row[1] and row[2] != alt_row[2]
        for row, alt_row in zip(mapping, alt_mapping)
    )
    assert all(sorted(column) != list(column) for column in list(zip(*mapping))[1:])


def test_mapping_fails_only_after_register_numbers_are_exhausted(spark, tmp_path):
    clients = [
        {"record_id": i, "kind": "client", "base_entity_id": str(i)} for i in range(901)
    ]
    mapping_df = client_id_mapping(
        spark,
        write_tables(tmp_path / "full", core_records=clients[:900]),
        secret=SECRET,
        digits=3,
    )
    assert rows(mapping_df, "unique_id") == [
        (str(number),) for number in range(100, 1000)
    ]
    with pytest.raises(Exception, match="more clients than register numbers"):
        client_id_mapping(
            spark,
            write_tables(tmp_path / "over", core_records=clients),
            secret=SECRET,
            digits=3,
        ).collect()


def test_pseudonymisation_requires_secret(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="needs a secret"):
        database.pseudonymise_database(spark, odd_dir, tmp_path)


def test_broken_reference_raises_referential_integrity_error(spark, odd_dir):
    source_df = read_table(spark, odd_dir, "core_records")
    with pytest.raises(database.ReferentialIntegrityError):
        database.require_same_links(
            source_df, source_df.withColumn("relational_id", lit("nobody"))
        )


def test_attributes_are_masked_or_preserved_with_json_type(spark, odd_dir):
    json_types = {
        str: "string",
        bool: "boolean",
        int: "number",
        float: "number",
        list: "array",
        dict: "object",
    }
    expected = {}
    for record in read_rows(odd_dir, "core_records"):
        body = find_parent_container(parse(record["body"]), "attributes")
        if record["kind"] == "client" and body and isinstance(body["attributes"], dict):
            expected |= {
                (record["record_id"], name): value
                for name, value in body["attributes"].items()
            }

    actual = rows(mask_client_attributes(spark, odd_dir, secret=SECRET))
    assert [row[:2] for row in actual] == sorted(expected)
    for record_id, name, masked, preserved, json_type in actual:
        old = expected[record_id, name]
        if name in ATTRIBUTE_PATTERNS:
            assert re.fullmatch(ATTRIBUTE_PATTERNS[name], masked) and (
                preserved,
                json_type,
            ) == (None, "string")
        else:
            serialized = (
                old
                if old is None or isinstance(old, str)
                else json.dumps(old, separators=(",", ":"))
            )
            assert (masked, preserved, json_type) == (
                None,
                serialized,
                json_types.get(type(old), "null"),
            )


def test_stored_mapping_is_applied_once_and_must_be_one_to_one(spark, tmp_path):
    alert = {"kind": "alert", "body": '{"entityId": "a"}'}
    alerts = [
        alert | {"record_id": i, "base_entity_id": original_id}
        for i, original_id in enumerate("abz")
    ]
    data_dir = write_tables(tmp_path / "in", core_records=alerts)
    schema = "original_id string, generated_id string"
    make_df(spark, [("a", "b"), ("b", "c")], schema).write.parquet(f"{tmp_path}/chain")
    make_df(spark, [("a", "c"), ("b", "c")], schema).write.parquet(f"{tmp_path}/merge")

    remapped_df = remap_client_references(spark, data_dir, tmp_path / "chain")
    expected = [("b", "b", True), ("c", "c", True), ("z", "a", False)]
    assert rows(remapped_df, "base_entity_id", "body_entity_id", "remapped") == expected
    with pytest.raises(KeyViolationError):
        remap_client_references(spark, data_dir, tmp_path / "merge")


def test_id_hashing_preserves_other_json_fields(spark, odd_dir, tmp_path):
    def normalize_doc(text: str | None, rewrite: bool = False):
        document = parse(text)
        if not isinstance(document, dict):
            return repr(text)
        if rewrite and isinstance(document.get("_id"), str):
            document["_id"] = md5(document["_id"].encode()).hexdigest()
        return canonicalize_json(
            document | {"_rev": "1-version"}
            if rewrite and "_rev" in document
            else document
        )

    hash_document_ids(spark, odd_dir, tmp_path)
    source_rows = read_rows(odd_dir, "doc_store")
    hashed_df = read_published(spark, tmp_path, "hashed_documents")
    assert "doc_id" not in hashed_df.columns
    expected = sorted(normalize_doc(row["doc"], rewrite=True) for row in source_rows)
    assert sorted(normalize_doc(row["doc"]) for row in records(hashed_df)) == expected
    unhashed_ids = sorted(
        (row["doc_id"],)
        for row in source_rows
        if not isinstance(parse(row["doc"]), dict)
    )
    assert (
        rows(read_published(spark, tmp_path, "unhashed_documents"), "doc_id")
        == unhashed_ids
    )


def test_audit_detects_leaks_for_skewed_entity_id(spark, tmp_path):
    names = [f"Náme{i}" for i in range(3 * audit.MAX_VALUES_TO_SCAN)]
    hot_key_rows = [
        {"kind": "client", "first_name": name, "last_name": "a.c*"} for name in names
    ]
    for note in [
        "aunt of NÁME17",
        "x" * 30_000 + "\nnáme150",
        "náme",
        "abcc",
        "😀a.c*",
    ]:
        hot_key_rows.append(
            {"kind": "event", "body": json.dumps({"obs": [{"values": [None, note]}]})}
        )
    core_records = [
        record | {"record_id": i, "base_entity_id": "all"}
        for i, record in enumerate(hot_key_rows)
    ]
    data_dir = write_tables(tmp_path, core_records=core_records)
    leaks_df = audit.masking_leak_audit(spark, data_dir)
    assert leaks_df.count() == 3
    assert_matches_expected_sql(leaks_df, data_dir, "masking_leak_audit")
