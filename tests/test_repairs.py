"""Tests that data repairs make only the intended changes and are idempotent."""

from datetime import datetime

import pytest

from carelens.operators.checks import KeyViolationError
from carelens.quality import duplicates, migration, photos
from carelens.quality.backfill import backfill_encounter_locations
from carelens.quality.org_units import repair_ids
from carelens.sources.catalog import read_published
from carelens.sources.tables import SchemaMismatchError, read_table
from tests.support import (
    to_multiset,
    make_child,
    document,
    encounter,
    make_df,
    make_observation,
    records,
    rows,
    write_tables,
)

RUN_TIME = datetime(2020, 2, 3, 4, 5)


@pytest.fixture(scope="module")
def weighings_dir(spark, tmp_path_factory) -> str:
    """Write weight encounters: 1 to 3 are duplicates with a null location, 4 is unique, and only 1 has an event."""
    visits = [
        encounter(encounter_id, 2, location_id=None) for encounter_id in (1, 2, 3)
    ] + [encounter(4, 2)]
    obs = [
        make_observation(obs_id, visit, 5089)
        for obs_id, visit in enumerate([*visits, visits[3]])
    ]
    events = [
        document("a", type="Event", identifiers={"MRS_UUID": "encounter-1"}),
        document("b", type="Event"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("weighings"),
        encounters=visits,
        obs=obs,
        doc_store=events,
    )


def test_voiding_skips_unique_and_event_linked_encounters_and_is_idempotent(
    spark, weighings_dir, tmp_path
):
    result_df = duplicates.void_duplicate_encounters(
        spark, weighings_dir, tmp_path, RUN_TIME
    )
    assert rows(result_df.filter("voided = 1"), "encounter_id", "date_voided") == [
        (2, RUN_TIME),
        (3, RUN_TIME),
    ]
    assert rows(read_published(spark, tmp_path, "void_summary")) == [(4, 2)]

    event_uuids_df = make_df(spark, [("encounter-1",), (None,)], "uuid string")
    rerun_df = duplicates.void_duplicates(
        result_df, read_table(spark, weighings_dir, "obs"), event_uuids_df, RUN_TIME
    )
    assert rows(rerun_df) == rows(result_df)


def test_min_group_size_one_voids_all_weight_encounters_without_events(
    spark, weighings_dir
):
    result_df = duplicates.void_duplicate_encounters(
        spark, weighings_dir, min_group_size=1
    )
    assert rows(result_df.filter("voided = 1"), "encounter_id") == [(2,), (3,), (4,)]


def test_large_duplicate_group_lists_all_ids_in_numeric_order(spark, tmp_path):
    ids = [i * 997 for i in range(-3, 2000)]
    visits = [encounter(encounter_id, 2) for encounter_id in reversed(ids)]
    obs = [make_observation(obs_id, visit, 5089) for obs_id, visit in enumerate(visits)]
    groups_df = duplicates.duplicate_encounter_groups(
        spark, write_tables(tmp_path, encounters=visits, obs=obs)
    )
    assert rows(groups_df, "encounter_ids", "encounter_count") == [
        (",".join(map(str, ids)), len(ids))
    ]


def test_photo_upsert_from_directory_preserves_file_names(spark, tmp_path):
    (tmp_path / "photos").mkdir()
    for name in ("Z1.JPG", "Z2.png", "Z3.jpeg", "unknown.jpg"):
        (tmp_path / "photos" / name).touch()
    existing_photos = [
        {"attribute_type": 29, "value": name, "creator": 4}
        for name in ("first", "second")
    ]
    persons = [
        make_child(1, attributes=None),
        make_child(2, attributes=existing_photos),
        make_child(3),
    ]
    data_dir = write_tables(tmp_path / "in", persons=persons)
    assert rows(
        photos.upsert_photo_attributes(spark, data_dir, photo_dir=tmp_path / "photos")
    ) == [
        (1, 1, 29, "Z1.JPG", 1, "inserted"),
        (2, 1, 29, "first", 4, "kept"),
        (2, 2, 29, "Z2.png", 4, "updated"),
        (3, 1, 20, "card-3", 3, "kept"),
    ]


def test_photo_upsert_is_idempotent(spark, odd_dir):
    files_df = read_table(spark, odd_dir, "photo_files")
    upserted_df = photos.upsert_photos(read_table(spark, odd_dir, "persons"), files_df)
    columns = [
        "person_id",
        "attributes.attribute_type",
        "attributes.value",
        "attributes.creator",
    ]
    assert rows(photos.upsert_photos(upserted_df, files_df), *columns) == rows(
        upserted_df, *columns
    )


def test_location_backfill_preserves_other_columns(spark, odd_dir, tmp_path):
    backfill_encounter_locations(spark, odd_dir, tmp_path)
    result_df = read_published(spark, tmp_path, "encounters").drop(
        "location_id", "filled_from"
    )
    assert to_multiset(records(result_df)) == to_multiset(
        records(read_table(spark, odd_dir, "encounters").drop("location_id"))
    )


def test_repair_ids_is_idempotent(spark, odd_dir):
    repaired_df = repair_ids(read_table(spark, odd_dir, "locations"))
    assert rows(repair_ids(repaired_df)) == rows(repaired_df)


def test_appended_rows_use_defaults_from_initial_migration(spark, tmp_path):
    rerun_time = datetime(2021, 1, 1)
    schema = "concept_name_id bigint, name string, locale string"
    data_dir = write_tables(
        tmp_path / "in",
        concept_names=[{"concept_name_id": 1, "name": "a", "locale": "en"}],
    )
    migration.migrate_concept_names(spark, data_dir, tmp_path, RUN_TIME)
    migration.migrate_concept_names(spark, tmp_path, tmp_path, rerun_time)

    migration.append_batch(
        make_df(
            spark,
            [(1, "again", "fr", 9), (3, "c", "sw", None)],
            f"{schema}, changed_by int",
        ),
        tmp_path,
        rerun_time,
    )
    assert rows(read_published(spark, tmp_path, "concept_names_set_aside"), "name") == [
        ("again",)
    ]
    with pytest.raises(SchemaMismatchError, match="locale"):
        migration.append_batch(
            make_df(spark, [(4, "d")], "concept_name_id bigint, name string"), tmp_path
        )
    with pytest.raises(KeyViolationError):
        migration.append_batch(make_df(spark, [(4, "d", "en")] * 2, schema), tmp_path)

    make_df(spark, [(2, "b", "fr")], schema).write.parquet(
        f"{tmp_path}/delivery/concept_names.parquet"
    )
    result_df = migration.load_concept_names(spark, tmp_path / "delivery", tmp_path)
    assert rows(result_df, "name", "date_created", "changed_by", "date_changed") == [
        ("a", None, 1, RUN_TIME),
        ("b", RUN_TIME, 1, RUN_TIME),
        ("c", rerun_time, None, rerun_time),
    ]


def test_concept_source_migration_adds_null_unique_id(spark, tmp_path):
    make_df(spark, [(1,)], "source_id int").write.parquet(
        f"{tmp_path}/concept_reference_sources.parquet"
    )
    migrated_df = migration.migrate_concept_names(
        spark, tmp_path, run_time=RUN_TIME, table="concept_reference_sources"
    )
    assert records(migrated_df) == [
        {"source_id": 1, "changed_by": 1, "date_changed": RUN_TIME, "unique_id": None}
    ]
