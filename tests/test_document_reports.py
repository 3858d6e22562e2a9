"""Tests for the business rules of the document store reports, using small hand-verifiable datasets."""

import json
from datetime import date

import pytest

from carelens.documents.uploads import (
    ingest_upload_batches,
    merge_uploads,
    explode_envelopes,
    upsert_uploaded_documents,
)
from carelens.documents.views import refresh_document_views
from carelens.reports import births, stock, visits
from carelens.sources.catalog import read_published
from carelens.sources.sinks import read_export
from carelens.sources.tables import read_table
from tests.support import (
    parse_timestamp,
    client,
    document,
    make_form_document,
    location,
    records,
    rows,
    write_tables,
)

LOCATIONS = [
    location(1, "we North"),
    location(2, "so Lakeside", 1),
    location(10, "so Hill Clinic", 2, [4]),
    location(11, "Hill Zone", 10, [5]),
    location(12, "Both", 10, [4, 5]),
    location(13, "Orphan", 999, [4]),
]
TEAMS = [{"voided": 1, "location_ids": [1]}, {"voided": 0, "location_ids": [11, 10]}]
STAFF = [
    {"person_id": 2, "username": "biddemo"},
    {
        "person_id": 7,
        "username": "Nurse",
        "names": [{"given_name": "Ada"}],
        "memberships": TEAMS,
    },
]


@pytest.fixture(scope="module")
def register(spark, tmp_path_factory) -> str:
    hiv_exposed = {
        "PMTCT_Status": "703".ljust(36, "A"),
        "First_Health_Facility_Contact": "02-04-2017",
    }
    other_facility = {
        "Birth_Facility_Name": "Other",
        "Birth_Facility_Name_Other": "so Roadside",
    }
    documents = [
        client("c1", "kid", "old id", serverVersion=9, dateCreated="2017-01-01"),
        client(
            "c2",
            "kid",
            "Z1",
            serverVersion=10,
            gender="F",
            dateCreated="2017-04-02",
            relationships={"mother": ["mum"]},
        ),
        client("c3", "mum", identifiers={"M_ZEIR_ID": "Z1_mother"}),
        client("c4", "stray", "Z2"),
        make_form_document(
            "b1", "kid", "Birth Registration", hiv_exposed, serverVersion=1
        ),
        make_form_document(
            "b2",
            "kid",
            "Birth Registration",
            other_facility,
            serverVersion=2,
            locationId="place-12",
        ),
        make_form_document("b3", "stray", "Birth Registration", providerId="stranger"),
        make_form_document(
            "v1", "kid", "Vaccination", {"pcv_1": "x", "pcv_1_dose": "1", "bcg": None}
        ),
        make_form_document(
            "v2",
            "kid",
            "Vaccination",
            {"pcv_1": "sent again"},
            providerId="NURSE",
            type=None,
        ),
        make_form_document(
            "v3", "kid", "Vaccination", {"opv_0": "x"}, providerId="BidDemo"
        ),
        make_form_document(
            "g1",
            "kid",
            "Growth Monitoring",
            {"Weight_Kgs": "7,5", "Z_Score_Weight_Age": "-1.5"},
            locationId="place-12",
        ),
        make_form_document("g2", "kid", "Growth Monitoring", {"Weight_Kgs": "7kg"}),
        make_form_document(
            "s1",
            "stray",
            "Recurring Service",
            {"itn_1": "1065A", "vit_a_1": "1066A"},
            eventDate="?",
            locationId="place-13",
        ),
        {"doc_id": "cut", "doc": '{"type": "Event"'},
    ]
    move = {
        "stock_id": "m",
        "vaccine_type_id": "6",
        "providerid": "NURSE",
        "value": 5,
        "date_created": 1500242400000,
    }
    moves = [
        move,
        move | {"stock_id": "again"},
        move | {"providerid": "stranger"},
        move | {"providerid": "biddemo"},
    ]
    data_dir = tmp_path_factory.mktemp("register")
    return write_tables(
        data_dir,
        doc_store=documents,
        locations=LOCATIONS,
        staff=STAFF,
        stock_moves=moves,
    )


@pytest.fixture(scope="module")
def visit_output(spark, register, tmp_path_factory):
    """Publish the visit report twice and return the output directory."""
    output_dir = tmp_path_factory.mktemp("visits")
    for _ in range(2):
        visits.visit_report(spark, register, output_dir, date(2019, 6, 30))
    return output_dir


@pytest.fixture(scope="module")
def report(spark, visit_output):
    return read_published(spark, visit_output, "facility_encounters")


def test_dose_rows_share_visit_id_and_resent_forms_are_deduplicated(report):
    assert rows(
        report, "encounter_id", "visit_id", "bcg_1", "child_weighed", "pcv_1", "itn"
    ) == [
        (1, 1, 1, None, None, None),
        (2, 1, None, 1, None, None),
        (3, 1, None, None, 1, None),
        (4, 2, None, None, None, 1),
    ]


def test_keeps_z_score_when_weight_is_unparseable(report):
    assert rows(report.filter("child_weighed = 1"), "child_weight", "z_score") == [
        (None, -1.5)
    ]


def test_visit_uses_latest_client_and_lowest_active_team_location(report):
    columns = [
        "zeir_id",
        "mother_id",
        "child_hiv_expo",
        "facility_name",
        "district_name",
        "province_name",
        "provider_name",
    ]
    assert rows(report.filter("pcv_1 = 1"), *columns) == [
        ("Z1", "Z1_mother", "YES", "Hill Clinic", "Lakeside", "North", "Ada "),
    ]


def test_facility_tag_takes_precedence_and_orphan_location_has_null_district(report):
    locations = rows(
        report.filter("child_weighed = 1 OR itn = 1"), "facility_name", "district_name"
    )
    assert locations == [("Both", "Hill Clinic"), ("Orphan", None)]


def test_rerun_overwrites_export_and_reports_incomplete_rows(spark, visit_output):
    export_df = read_export(spark, visit_output, "facility_encounter_report_30_06_2019")
    assert export_df.columns == list(visits.HEADERS.values())
    assert (
        rows(export_df, "Gender", "Date of Birth") == [(None, None)] + [("F", None)] * 3
    )
    assert rows(
        read_published(spark, visit_output, "facility_encounters_incomplete")
    ) == [(4, "Z2", None, None)]


def test_birth_register_uses_latest_available_answer_per_field(spark, register):
    report_df = births.birth_register(spark, register)
    assert rows(
        report_df,
        "zeir_id",
        "date_first_seen",
        "facility_of_birth",
        "facility_name",
        "district",
    ) == [
        (zeir_id, date(2017, 4, 2), "so Roadside", "Both", "Lakeside")
        for zeir_id in ("Z1", "old id")
    ]


def test_birth_export_sorts_by_date_desc_nulls_first_and_can_keep_unknown_providers(
    spark, register, tmp_path
):
    births.birth_register(
        spark, register, tmp_path, date(2019, 6, 30), keep_unknown=True
    )
    part_files = sorted(
        (tmp_path / "facility_registration_report_30_06_2019").glob("*/*.csv")
    )
    ids = [
        line.split(",")[0]
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ]
    assert ids == ["Z2", "Z1", "old id"]


def test_duplicate_stock_movement_appears_once_per_team_location(spark, register):
    known_provider_rows = [
        (parse_timestamp("2017-07-17"), "M/MR", 7, name)
        for name in ("Hill Clinic", "Hill Zone")
    ]
    columns = ["moved_at", "vaccine_type", "provider_id", "location_name"]
    assert rows(stock.stock_report(spark, register), *columns) == known_provider_rows
    with_unknown_df = stock.stock_report(spark, register, keep_unknown=True)
    assert rows(with_unknown_df, *columns) == [
        (parse_timestamp("2017-07-17"), "M/MR", None, None),
        *known_provider_rows,
    ]


def test_stock_export_matches_published_table(spark, odd_dir, tmp_path):
    published_df = stock.stock_report(spark, odd_dir, tmp_path)
    export_df = read_export(spark, tmp_path, "facility_stock_activity")
    expected = rows(published_df, "provider_name", "location_name", "to_from")
    assert rows(export_df, "Provider name", "Location", "To/From") == expected


def test_refresh_overwrites_views_and_reports_malformed_documents_and_repeated_fields(
    spark, register, tmp_path
):
    duplicate_obs = [{"formSubmissionField": "Reaction"}] * 2 + [{}] * 2
    updated_dir = write_tables(
        tmp_path / "in",
        doc_store=[
            make_form_document("a1", "kid", "AEFI", obs=duplicate_obs),
            {"doc_id": "none"},
        ],
    )
    refresh_document_views(spark, register, tmp_path)
    counts = dict(rows(refresh_document_views(spark, updated_dir, tmp_path)))
    assert len(counts) == 14
    nonzero_counts = {name: count for name, count in counts.items() if count}
    assert nonzero_counts == {"event": 1, "aefi_event": 1, "aefi_event_obs": 4}
    assert rows(read_published(spark, tmp_path, "malformed_documents")) == [
        ("none", "malformed")
    ]
    assert rows(read_published(spark, tmp_path, "repeated_fields")) == [
        ("aefi", "a1", "Reaction", 2)
    ]


def test_ingest_writes_typed_tables_and_quarantines_invalid_envelopes(spark, tmp_path):
    envelopes = {
        "good.json": json.dumps(
            {
                "events": [{"id": "e", "obs": [{"values": [3]}]}],
                "stocks": [{"value": -5}],
            },
            indent=1,
        ),
        "ids.json": '{"clients": ["a"], "events": [{"id": "lost"}]}',
        "comma.json": '{"clients": [],}',
        "other.json": '{"clients": null}',
    }
    (tmp_path / "in").mkdir()
    for name, body in envelopes.items():
        (tmp_path / "in" / name).write_text(body)
    for _ in range(2):
        ingest_upload_batches(spark, "unused", tmp_path, envelope_dir=tmp_path / "in")

    assert rows(
        read_published(spark, tmp_path, "uploaded_events"), "doc_id", "obs.values"
    ) == [("e", [["3"]])]
    assert rows(read_published(spark, tmp_path, "uploaded_stocks"), "value") == [(-5,)]
    assert rows(
        read_published(spark, tmp_path, "rejected_envelopes"),
        "file_path",
        "reason",
        "body",
    ) == [
        ("comma.json", "not a JSON object", envelopes["comma.json"]),
        (
            "ids.json",
            "clients, events and stocks must be arrays of objects",
            envelopes["ids.json"],
        ),
        ("other.json", "no clients, events or stocks", envelopes["other.json"]),
    ]


def test_upsert_preserves_unknown_fields_and_is_idempotent(spark, tmp_path):
    updated_doc = {"id": "a", "serverVersion": 6, "novel": {"deep": [1, False, None]}}
    body = json.dumps(
        {
            "clients": [
                updated_doc,
                {"id": "b", "serverVersion": 5},
                {"id": "c"},
                {"serverVersion": 9},
            ]
        }
    )
    data_dir = write_tables(
        tmp_path / "in",
        doc_store=[document("a", serverVersion=5), document("b", serverVersion=5)],
        inbox=[{"message_id": 1, "channel": "sync", "body": body}],
    )
    outcomes = rows(
        upsert_uploaded_documents(spark, data_dir, tmp_path), "doc_id", "outcome"
    )
    assert outcomes == [("a", "updated"), ("b", "kept"), ("c", "inserted")]
    assert rows(
        read_published(spark, tmp_path, "documents_without_id"), "item_index"
    ) == [(3,)]

    merged_df = read_table(spark, tmp_path, "doc_store")
    assert (
        json.loads(records(merged_df.filter("doc_id = 'a'"))[0]["doc"]) == updated_doc
    )
    rerun_df = merge_uploads(
        merged_df, explode_envelopes(read_table(spark, data_dir, "inbox"))
    )
    assert rows(rerun_df, "doc_id", "doc", "outcome") == [
        (*row, "kept") for row in rows(merged_df)
    ]


def test_upserts_accumulate_across_batches(spark, tmp_path):
    for batch in ("first", "second"):
        inbox = [
            {
                "message_id": 1,
                "channel": "sync",
                "body": json.dumps({"events": [{"id": batch}]}),
            }
        ]
        data_dir = write_tables(
            tmp_path / batch, doc_store=[document("old")], inbox=inbox
        )
        merged_df = upsert_uploaded_documents(spark, data_dir, tmp_path / "out")
    assert rows(merged_df, "doc_id", "outcome") == [
        ("first", "kept"),
        ("old", "kept"),
        ("second", "inserted"),
    ]
