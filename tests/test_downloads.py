"""Tests for paginated tablet sync downloads, using hand-computed expected results."""

import json

import pytest

from carelens.documents.downloads import FOLDER, build_sync_downloads
from carelens.documents.uploads import ingest_upload_batches
from carelens.sources.catalog import read_published
from tests.support import client, make_form_document, location, rows, write_tables

LATEST_CLIENT_JSON = '{"_id":"c2","type":"Client","baseEntityId":"ann","serverVersion":2, "x":{"kg":3.20,"ok":[true,"%s"]}}'


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write test data with a hospital > clinic > zone hierarchy. The zone's forms sync only to the clinic."""
    locations = [
        location(1, "hospital", 1, [4]),
        location(2, "clinic", 1, [4, 5]),
        location(3, "zone", 2, [5]),
    ]
    events = [
        ("e5", "ann", 3, 10),
        ("e4", "bob", 2, 10),
        ("e3", "ann", 2, 30),
        ("e2", None, 1, 20),
        ("e1", "ann", 3, 40),
    ]
    events += [
        ("undated", "ann", 1, None),
        ("at zero", "ann", 1, 0),
        ("elsewhere", "ann", 9, 5),
    ]
    documents = [
        make_form_document(
            doc_id,
            entity_id,
            "Death",
            locationId=f"place-{location_id}",
            serverVersion=version,
        )
        for doc_id, entity_id, location_id, version in events
    ]
    documents += [
        {"doc_id": "c2", "doc": LATEST_CLIENT_JSON},
        client("c3", "ann", serverVersion=1),
        client("c1", "bob"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("downloads"), locations=locations, doc_store=documents
    )


def test_pages_contain_ordered_events_and_latest_clients(spark, data_dir, tmp_path):
    manifest = rows(build_sync_downloads(spark, data_dir, tmp_path, page_size=3))
    expected = {
        (1, 1): (["c1", "c2"], ["e4", "e2", "e3"]),
        (2, 1): (["c1", "c2"], ["e4", "e5", "e3"]),
        (2, 2): (["c2"], ["e1"]),
    }
    assert [entry[:5] for entry in manifest] == [
        (*page_key, kind, position, doc_id)
        for page_key, id_lists in expected.items()
        for kind, doc_ids in zip(("client", "event"), id_lists)
        for position, doc_id in enumerate(doc_ids, 1)
    ]
    for *page_key, body in rows(
        read_published(spark, tmp_path / FOLDER, "inbox"), "facility_id", "page", "body"
    ):
        envelope, (client_ids, event_ids) = json.loads(body), expected[tuple(page_key)]
        assert [
            [doc["_id"] for doc in envelope[name]] for name in ("clients", "events")
        ] == [client_ids, event_ids]
        assert envelope["no_of_events"] == len(event_ids) and LATEST_CLIENT_JSON in body

    ingested = rows(
        ingest_upload_batches(spark, tmp_path / FOLDER), "kind", "item_index", "doc_id"
    )
    assert ingested == sorted(
        (kind, position - 1, doc_id) for _, _, kind, position, doc_id, _ in manifest
    )


def test_rerun_with_later_version_overwrites_pages(spark, data_dir, tmp_path):
    build_sync_downloads(spark, data_dir, tmp_path, page_size=1)
    assert rows(
        build_sync_downloads(spark, data_dir, tmp_path, last_version=30), "doc_id"
    ) == [("c2",), ("e1",)]
    assert rows(
        read_published(spark, tmp_path / FOLDER, "inbox"), "facility_id", "page"
    ) == [(2, 1)]
