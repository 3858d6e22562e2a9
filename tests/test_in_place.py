"""Test in-place repairs, which rewrite only affected partitions, on a dataset small enough to verify by hand."""

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from carelens.jobs import JOBS
from carelens.quality.in_place import (
    CHANGE_LOG,
    PRIMARY_KEYS,
    PART_REPORT,
    apply_repairs,
    repair_tables_in_place,
)
from carelens.sources.catalog import query_published, read_published
from carelens.sources.parts import PendingChangeError
from carelens.sources.tables import read_table
from tests.support import (
    parse_timestamp,
    make_child,
    client,
    encounter,
    snapshot_files,
    make_form_document,
    make_observation,
    rows,
    write_tables,
)

EXPECTED_LOG = [
    ("photo", "2", "inserted", 2, None, "Z2.jpg"),
    ("photo", "3", "updated", 3, "old.jpg", "Z3.png"),
    ("replay", "lost-weighing", "inserted", 1, None, "2"),
    ("replay", "lost-without-answers", "inserted", 1, None, "6"),
    ("void", "1", "updated", 1, None, "Duplicate Encounter"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, spark) -> str:
    """Write 16 children with one weight encounter each, plus an unsynced form duplicating the first child's."""
    encounters = [
        encounter(person_id, 2, person_id, location_id=None)
        for person_id in range(1, 17)
    ]
    photos = {3: "old.jpg", 16: "Z16.jpg"}
    persons = [
        make_child(n, attributes=[{"attribute_type": 29, "value": photos[n]}])
        for n in photos
    ]
    weight_obs = [
        {
            "formSubmissionField": "Weight_Kgs",
            "fieldCode": "5089".ljust(36, "A"),
            "values": ["7.5"],
        }
    ]
    return write_tables(
        tmp_path_factory.mktemp("unrepaired"),
        encounters=encounters,
        obs=[
            make_observation(visit["encounter_id"], visit, 5089, value_numeric=7.0)
            for visit in encounters
        ],
        persons=persons
        + [
            make_child(person_id)
            for person_id in range(1, 17)
            if person_id not in photos
        ],
        photo_files=[
            {"file_path": path, "modified_at": parse_timestamp("2019-01-01")}
            for path in ("Z2.jpg", "Z3.png", "Z16.jpg")
        ],
        doc_store=[
            client("c", "first", identifiers={"MRS_UUID": "person-1"}),
            make_form_document(
                "w",
                "first",
                "Growth Monitoring",
                obs=weight_obs,
                identifiers={"MRS_UUID": "lost-weighing"},
            ),
            make_form_document(
                "d", "first", "Death", identifiers={"MRS_UUID": "lost-without-answers"}
            ),
        ],
    )


@pytest.fixture(scope="module")
def unrepaired(spark, data_dir, tmp_path_factory) -> Path:
    store_dir = tmp_path_factory.mktemp("stored")
    assert (
        rows(
            repair_tables_in_place(spark, data_dir, store_dir, repairs=[], min_parts=4)
        )
        == []
    )
    return store_dir


@pytest.fixture(scope="module")
def repaired(spark, data_dir, unrepaired, tmp_path_factory) -> Path:
    store_dir = shutil.copytree(
        unrepaired, tmp_path_factory.mktemp("repaired") / "store"
    )
    source_files = snapshot_files(data_dir)
    assert rows(repair_tables_in_place(spark, data_dir, store_dir)) == EXPECTED_LOG
    assert snapshot_files(data_dir) == source_files
    return store_dir


def test_rewrites_only_partitions_with_changed_rows(spark, unrepaired, repaired):
    def get_partitions(files) -> set[tuple[str, int]]:
        matches = (
            re.fullmatch(r"(encounters|obs|persons)/.*/part=(\d+)/.*", name)
            for name, _ in files
        )
        return {(match[1], int(match[2])) for match in matches if match}

    before = snapshot_files(unrepaired).items()
    after = snapshot_files(repaired).items()
    assert get_partitions(before - after) == {("encounters", 0), ("persons", 0)}
    assert get_partitions(after - before) == {
        ("encounters", 0),
        ("encounters", 4),
        ("obs", 4),
        ("persons", 0),
    }
    assert rows(read_published(spark, repaired, PART_REPORT).drop("part")) == [
        ("photo", "persons", 1, 0, 3),
        ("replay", "encounters", 0, 1, 4),
        ("replay", "obs", 0, 1, 4),
        ("void", "encounters", 1, 0, 4),
    ]
    assert not list((repaired / "_changes").rglob("*.parquet"))


def test_reports_and_sql_read_repaired_tables_in_place(spark, data_dir, repaired):
    report_df = JOBS["encounter_report"](spark, [repaired, data_dir])
    assert rows(report_df.filter("person_id = 1"), "encounter_id", "child_weight") == [
        (17, 7.5)
    ]
    assert rows(
        query_published(
            spark, repaired, "SELECT count(*), sum(voided) FROM encounters", "mended"
        )
    ) == [(18, 1)]


def test_repairs_are_idempotent(spark, data_dir, repaired):
    files_before = snapshot_files(repaired)
    assert rows(repair_tables_in_place(spark, data_dir, repaired)) == []
    assert snapshot_files(repaired) == files_before


@pytest.mark.parametrize("killed_at", [2, 5, 7])
def test_recovers_from_crash_during_partition_overwrite_without_loss_or_duplicates(
    spark, data_dir, unrepaired, repaired, tmp_path, monkeypatch, killed_at
):
    """Simulate a worst-case crash: after old partitions are deleted but before new ones are written."""
    store_dir = shutil.copytree(unrepaired, tmp_path / "store")
    original_write = DataFrameWriter.parquet
    overwrite_paths = []

    def write_or_crash(writer, path, mode=None, **options):
        overwrite_paths.extend([path] if mode == "overwrite" else [])
        if len(overwrite_paths) < killed_at:
            return original_write(writer, path, mode, **options)
        for (partition_id,) in rows(writer._df.select("part").distinct()):
            shutil.rmtree(f"{path}/part={partition_id}", ignore_errors=True)
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(DataFrameWriter, "parquet", write_or_crash)
        apply_repairs(spark, store_dir, data_dir)
    with pytest.raises(PendingChangeError):
        read_table(spark, store_dir, "encounters")
    apply_repairs(spark, store_dir, data_dir)
    for name in (*PRIMARY_KEYS, CHANGE_LOG, PART_REPORT):
        assert rows(read_published(spark, store_dir, name)) == rows(
            read_published(spark, repaired, name)
        )


def test_rejects_unknown_repairs_and_invalid_store_directories(
    spark, data_dir, unrepaired
):
    with pytest.raises(ValueError):
        apply_repairs(spark, unrepaired, data_dir, ["void", "shred"])
    with pytest.raises(FileNotFoundError):
        apply_repairs(spark, data_dir, data_dir)
