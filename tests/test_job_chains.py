"""Integration tests for jobs whose output tables are read by downstream jobs."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from carelens.dimensions.importing import import_flat_source_tables
from carelens.documents.validation import validate_synced_ids
from carelens.identity.merging import merge_duplicate_children
from carelens.plans import archive, repairs
from carelens.reports.visits import visit_report
from carelens.sources.catalog import read_published
from carelens.sources.schemas import FLAT_SCHEMAS
from carelens.sources.tables import SchemaMismatchError, flatten_sources, read_table
from tests.support import (
    make_arrow_table,
    parse_timestamp,
    make_child,
    client,
    document,
    encounter,
    make_form_document,
    make_df,
    location,
    make_observation,
    records,
    rows,
    write_tables,
)


def test_reports_use_lookups_imported_from_flat_tables(spark, tmp_path):
    # The password is a dummy test value.
    schemas = FLAT_SCHEMAS | {
        "users": "person_id int, username string, password string"
    }
    flat_tables = {
        "location": [(1, "District", None, "u1"), (10, "so Clinic", 1, "u10")],
        "location_tag_map": [(10, 4), (10, 2), (10, 4)],
        "users": [(7, "Nurse", "not-a-real-one")],
        "person_name": [
            (9, 7, "Ada", None, "Phiri"),
            (3, 7, "Ada", None, "Banda"),
            (4, 99, "A", None, "Patient"),
        ],
        "team_member": [(1, 7, "m1", "i", 0), (2, 7, "m2", "i", 1)],
        "member_location": [(1, 11), (1, 10), (2, 1)],
        "concept_name": [
            (1, 5, "Full", "en", "FULLY_SPECIFIED"),
            (2, 5, "Short", "en", None),
            (3, 6, "Oui", "fr", None),
        ],
    }

    def write_flat_table(name: str, schema: str) -> None:
        columns = make_arrow_table([], schema).column_names
        pq.write_table(
            make_arrow_table(
                [dict(zip(columns, row)) for row in flat_tables.get(name, [])], schema
            ),
            tmp_path / f"{name}.parquet",
        )

    for name, schema in schemas.items():
        write_flat_table(name, schema)
    assert rows(import_flat_source_tables(spark, tmp_path, tmp_path / "lookups")) == [
        ("concept", 5, "Full", None, None, []),
        ("concept", 6, None, None, None, []),
        ("location", 1, "District", None, None, []),
        ("location", 10, "so Clinic", None, 1, [2, 4]),
        ("user", 7, "Ada Phiri", "Nurse", None, [10, 11]),
    ]
    write_flat_table("provider", "provider_id bigint, person_id bigint")
    with pytest.raises(SchemaMismatchError, match="provider.name"):
        import_flat_source_tables(spark, tmp_path, tmp_path / "lookups")

    data_dir = write_tables(
        tmp_path / "in",
        doc_store=[
            client("c", "e", "Z1"),
            make_form_document("f", "e", "Vaccination", {"bcg": "x"}),
        ],
    )
    report_df = visit_report(spark, flatten_sources(tmp_path / "lookups", data_dir))
    assert rows(report_df, "facility_name", "district_name", "provider_name") == [
        ("Clinic", "District", "Ada Phiri")
    ]


def test_chained_repairs_resume_without_rerunning_completed_steps(
    spark, tmp_path, monkeypatch
):
    visits = [
        encounter(1, 2),
        encounter(2, 2),
        encounter(3, 2, time="2018-04-01", location_id=None),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        encounters=visits,
        obs=[
            make_observation(obs_id, visit, 5089, value_numeric=5.0)
            for obs_id, visit in enumerate(visits)
        ],
        persons=[make_child(1)],
        locations=[location(10, "Clinic")],
        doc_store=[
            document("a", type="Event", identifiers={"MRS_UUID": "encounter-1"})
        ],
        photo_files=[
            {
                "file_path": "Z1.jpg",
                "size_bytes": 1,
                "modified_at": parse_timestamp("2018-01-01"),
            }
        ],
    )

    def raise_storage_error(*_):
        raise OSError("the storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(repairs, "upsert_photo_attributes", raise_storage_error)
        repairs.repair_and_report_run(spark, data_dir, tmp_path)
    monkeypatch.setattr(repairs, "void_duplicate_encounters", raise_storage_error)
    assert rows(repairs.repair_and_report_run(spark, data_dir, tmp_path)) == [
        ("activity_report", 10, 2, 2, 1),
        ("encounter_report", -1, 1, 0, 0),
        ("encounter_report", 10, 2, 2, 1),
        ("registration_report", 10, 1, 1, 1),
    ]
    assert rows(
        read_table(spark, tmp_path, "encounters"),
        "encounter_id",
        "voided",
        "location_id",
    ) == [
        (1, 0, 10),
        (2, 1, 10),
        (3, 0, 10),
    ]
    assert rows(read_table(spark, tmp_path, "persons"), "attributes.value") == [
        (["card-1", "Z1.jpg"],)
    ]


def test_restore_replaces_both_tables_atomically(spark, tmp_path):
    full_date, empty_date, partial_date = (date(2019, month, 1) for month in (1, 2, 3))
    schema = (
        "zeir_id string, facility_name string, encounter_date date, date_of_birth date"
    )
    report_df = make_df(
        spark, [("Z1", None, full_date, None), ("Z1", None, empty_date, None)], schema
    )
    archive.archive_tables(
        dict.fromkeys(archive.ARCHIVED_TABLES, report_df), tmp_path, full_date
    )
    archive.archive_tables(
        dict.fromkeys(archive.ARCHIVED_TABLES, report_df.limit(0)), tmp_path, empty_date
    )
    archive.archive_tables(
        {"facility_encounters": report_df.limit(1)}, tmp_path, partial_date
    )

    expected = [
        ("birth_registration", "", 2, 1, None),
        ("facility_encounters", "", 2, 1, empty_date),
    ]
    assert (
        rows(
            archive.restore_archived_reports(
                spark, tmp_path, full_date, tmp_path / "out"
            )
        )
        == expected
    )
    with pytest.raises(FileNotFoundError, match="birth_registration"):
        archive.restore_archived_reports(
            spark, tmp_path, partial_date, tmp_path / "out"
        )
    assert rows(archive.published_inventory(spark, tmp_path / "out")) == expected
    assert (
        rows(
            archive.restore_archived_reports(
                spark, tmp_path, empty_date, tmp_path / "out"
            )
        )
        == []
    )


def test_merge_remaps_references_to_master_record_and_is_idempotent(spark, tmp_path):
    def make_identifiers(*entries: tuple) -> list[dict]:
        return [
            dict(zip(("identifier", "identifier_type", "voided"), entry))
            for entry in entries
        ]

    birthdate = date(2018, 1, 1)
    persons = [
        make_child(
            1,
            birthdate=birthdate,
            identifiers=make_identifiers(("B", 17, 1), ("A", 17, 0)),
        ),
        make_child(
            2,
            birthdate=birthdate,
            identifiers=make_identifiers(
                ("A", 17, 0), ("B", 17, 0), ("C", 17, 1), (None, 17, 0)
            ),
        ),
        make_child(
            3,
            birthdate=birthdate,
            identifiers=make_identifiers(("B", 17, 0), ("A", 18, 0)),
        ),
        make_child(
            4,
            relatives=[
                {"person_a": 3, "relationship": "Guardian"},
                None,
                {"person_a": 99},
            ],
        ),
    ]
    visits = [
        encounter(encounter_id, 2, patient_id)
        for encounter_id, patient_id in enumerate([1, 2, 3, 99])
    ]
    data_dir = write_tables(
        tmp_path / "in",
        persons=persons,
        encounters=visits,
        obs=[make_observation(1, visits[2], 5089)],
    )
    assert rows(merge_duplicate_children(spark, data_dir, tmp_path / "once")) == [
        (1, None, 0, ["A", "B"], 3, 1),
        (2, 1, 1, ["A", "B"], 0, 0),
        (3, 1, 1, ["A", "B"], 0, 0),
        (4, None, 0, ["Z4"], 0, 0),
    ]
    merged_by_id = {
        row["person_id"]: row
        for row in records(read_table(spark, tmp_path / "once", "persons"))
    }
    assert merged_by_id[1]["identifiers"] == make_identifiers(
        ("A", 18, 0), ("B", 17, 0), ("B", 17, 1), ("A", 17, 0)
    )
    assert [
        relative and relative["person_a"] for relative in merged_by_id[4]["relatives"]
    ] == [1, None, 99]

    merge_duplicate_children(spark, tmp_path / "once", tmp_path / "twice")
    for table in ("persons", "encounters", "obs"):
        assert rows(read_table(spark, tmp_path / "twice", table)) == rows(
            read_table(spark, tmp_path / "once", table)
        )


def test_sync_validation_reports_ids_to_resend(spark, tmp_path):
    payloads = [
        {"clients": ["e", "e", "", "s"], "events": ["s", "lost"]},
        {"clients": ["e"], "events": None},
        {"clients": ["e"], "events": [1.5]},
        {"clients": ["e", None]},
        {"clients": [{"id": "e"}]},
        {"clients": "e", "events": ["s"]},
    ]
    inbox = [
        {"message_id": n, "channel": "sync", "body": json.dumps(payload)}
        for n, payload in enumerate(payloads)
    ] * 2
    documents = [
        client("new", "e", serverVersion=2),
        client("old", "e"),
        make_form_document("f", "e", "AEFI", formSubmissionId="s"),
    ]
    assert rows(
        validate_synced_ids(
            spark,
            write_tables(tmp_path / "in", inbox=inbox, doc_store=documents),
            tmp_path,
        )
    ) == [
        (0, "client", "", 0, None, True),
        (0, "client", "e", 2, "new", False),
        (0, "client", "s", 0, None, True),
        (0, "event", "lost", 0, None, True),
        (0, "event", "s", 1, "f", False),
        (1, "client", "e", 2, "new", False),
    ]
    assert rows(read_published(spark, tmp_path, "sync_replies")) == [
        (0, ["", "s"], ["lost"]),
        (1, [], []),
    ]
