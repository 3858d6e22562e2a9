"""Tests for in-place location backfills and registration merges, using a small hand-verifiable dataset."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from carelens.jobs import JOBS
from carelens.quality.in_place import (
    CHANGE_LOG,
    PRIMARY_KEYS,
    PART_REPORT,
    apply_repairs,
    consolidate_records_in_place,
    init_partitioned_store,
    undo_consolidation,
)
from carelens.sources.catalog import read_published
from carelens.sources.tables import read_table
from tests.support import (
    to_multiset,
    make_child,
    encounter,
    snapshot_files,
    make_observation,
    records,
    rows,
    write_tables,
)

BIRTH_DATE = date(2018, 1, 1)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, spark) -> str:
    """Person 2 duplicates child 1. Child 16 has two encounters with null locations; only the first has a provider."""
    encounters = [encounter(n, 2, n, provider_id=7) for n in range(1, 15)]
    encounters += [
        encounter(15, 2, 16, location_id=None, provider_id=7),
        encounter(16, 2, 16, location_id=None),
    ]
    duplicate = make_child(
        2,
        birthdate=BIRTH_DATE,
        identifiers=make_child(1)["identifiers"] + make_child(2)["identifiers"],
    )
    return write_tables(
        tmp_path_factory.mktemp("scattered"),
        encounters=encounters,
        obs=[
            make_observation(visit["encounter_id"], visit, 5089, value_numeric=7.0)
            for visit in encounters
        ],
        persons=[
            duplicate,
            *(make_child(n, birthdate=BIRTH_DATE) for n in range(1, 17) if n != 2),
        ],
    )


@pytest.fixture(scope="module")
def store(spark, data_dir, tmp_path_factory) -> Path:
    store_dir = tmp_path_factory.mktemp("consolidated")
    consolidate_records_in_place(spark, data_dir, store_dir, min_parts=4)
    return store_dir


def test_logs_old_and_new_values_for_every_changed_row(spark, store):
    changes = rows(
        read_published(spark, store, CHANGE_LOG),
        "job",
        "row_key",
        "person_id",
        "old_value",
        "new_value",
    )
    assert changes[:3] == [
        ("backfill", "15", 16, None, "10"),
        ("merge", "encounters/2", 1, "2", "1"),
        ("merge", "obs/2", 1, "2", "1"),
    ]

    def parse_person_state(payload: str) -> tuple[int, list[str]]:
        return json.loads(payload)["voided"], [
            entry["identifier"] for entry in json.loads(payload)["identifiers"]
        ]

    assert [
        (key, parse_person_state(old), parse_person_state(new))
        for _, key, _, old, new in changes[3:]
    ] == [
        ("persons/1", (0, ["Z1"]), (0, ["Z2", "Z1"])),
        ("persons/2", (0, ["Z1", "Z2"]), (1, ["Z1", "Z2"])),
    ]


def test_each_repair_rewrites_one_partition_per_affected_table(spark, store):
    affected = [("backfill", "encounters"), *(("merge", name) for name in PRIMARY_KEYS)]
    assert rows(read_published(spark, store, PART_REPORT).drop("part")) == [
        (*entry, 1, 0, 3) for entry in affected
    ]


def test_in_place_tables_match_output_of_full_rewrite_jobs(
    spark, data_dir, store, tmp_path
):
    for job in ("backfill_encounter_locations", "merge_duplicate_children"):
        JOBS[job](spark, [tmp_path, data_dir], tmp_path)
    for name in PRIMARY_KEYS:
        assert rows(read_table(spark, store, name)) == rows(
            read_table(spark, tmp_path, name)
        )


def test_rerun_is_idempotent_and_does_not_propagate_backfilled_locations(
    spark, data_dir, store, tmp_path
):
    store_copy = shutil.copytree(store, tmp_path / "store")
    files_before = snapshot_files(store_copy)
    assert rows(apply_repairs(spark, store_copy, data_dir, ["backfill", "merge"])) == []
    assert snapshot_files(store_copy) == files_before
    assert rows(
        read_table(spark, store_copy, "encounters").filter("patient_id = 16"),
        "location_id",
    ) == [(None,), (10,)]


def test_merging_registration_without_records_does_not_rewrite_encounters_or_obs(
    spark, tmp_path
):
    visit = encounter(1, 2)
    store_dir = tmp_path / "store"
    persons = [
        make_child(n, birthdate=BIRTH_DATE, identifiers=make_child(1)["identifiers"])
        for n in (1, 2)
    ]
    source_dir = write_tables(
        tmp_path / "in",
        encounters=[visit],
        obs=[make_observation(1, visit, 5089)],
        persons=persons,
    )
    init_partitioned_store(
        spark, source_dir, str(store_dir), rows_per_part=1, min_parts=1
    )
    files_before = [snapshot_files(store_dir / name) for name in ("encounters", "obs")]
    assert rows(apply_repairs(spark, store_dir, source_dir, ["merge"]), "row_key") == [
        ("persons/2",)
    ]
    assert [
        snapshot_files(store_dir / name) for name in ("encounters", "obs")
    ] == files_before


def test_undo_rewrites_only_affected_partitions_is_idempotent_and_allows_reapply(
    spark, data_dir, store, tmp_path
):
    store_copy = shutil.copytree(store, tmp_path / "store")
    assert rows(
        undo_consolidation(spark, store_copy),
        "job",
        "row_key",
        "person_id",
        "old_value",
        "new_value",
    )[:3] == [
        ("unfill", "15", 16, "10", None),
        ("unmerge", "encounters/2", 2, "1", "2"),
        ("unmerge", "obs/2", 2, "1", "2"),
    ]
    assert (
        rows(
            read_published(spark, store_copy, PART_REPORT),
            "parts_rewritten",
            "parts_kept",
        )
        == [(1, 3)] * 8
    )
    files_before = snapshot_files(store_copy)
    assert (
        rows(undo_consolidation(spark, store_copy)) == []
        and snapshot_files(store_copy) == files_before
    )
    original_changes = rows(read_published(spark, store, CHANGE_LOG).drop("part"))
    assert (
        rows(consolidate_records_in_place(spark, data_dir, store_copy))
        == original_changes
    )


def test_undo_restores_edge_case_rows_exactly(spark, odd_dir, tmp_path):
    changed_keys = rows(
        consolidate_records_in_place(spark, odd_dir, tmp_path, min_parts=2), "row_key"
    )
    assert rows(undo_consolidation(spark, tmp_path), "row_key") == changed_keys != []
    for name in PRIMARY_KEYS:
        assert to_multiset(records(read_table(spark, tmp_path, name))) == to_multiset(
            records(read_table(spark, odd_dir, name))
        )
