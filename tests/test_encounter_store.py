"""Tests for the bucketed encounters and obs store: incremental loads and shuffle avoidance in reports."""

import re
import shutil
from pathlib import Path

import pytest

from carelens.clinical.doses import get_vaccinations
from carelens.clinical.store import (
    PRIMARY_KEYS,
    add_delivery,
    rebucket_encounter_store,
    summarise_store,
)
from carelens.jobs import JOBS
from carelens.reports.encounters import with_care_columns
from carelens.sources.catalog import get_published_table
from carelens.sources.publishing import Release
from carelens.sources.sinks import replace_table
from carelens.sources.tables import read_as_stored, read_table, read_tables
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_expected_sql,
    encounter,
    snapshot_files,
    make_observation,
    get_physical_plan,
    rows,
    settings,
    write_tables,
)


@pytest.fixture(scope="module")
def store(spark, odd_dir, tmp_path_factory) -> str:
    """Load two deliveries, then copy the store to a path that is not registered in any catalog."""
    base_dir, (encounters, obs) = tmp_path_factory.mktemp("store"), read_tables(
        spark, odd_dir, *PRIMARY_KEYS
    )
    add_delivery(
        base_dir / "loaded",
        encounters.filter("encounter_id % 2 = 0"),
        obs.filter("obs_id % 3 = 0"),
        buckets=8,
    )
    add_delivery(base_dir / "loaded", encounters, obs, buckets=7)
    return str(shutil.copytree(base_dir / "loaded", base_dir / "copied"))


def test_store_rows_match_source_tables(spark, store, odd_dir):
    for name in PRIMARY_KEYS:
        assert rows(read_table(spark, store, name)) == rows(
            read_table(spark, odd_dir, name)
        )


@pytest.mark.parametrize(
    "report", ["encounter_report", "activity_report", "duplicate_encounter_groups"]
)
def test_reports_from_store_match_expected_sql(spark, store, odd_dir, report):
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_expected_sql(
            JOBS[report](spark, [store, odd_dir]), odd_dir, report
        )


def test_grouping_and_joining_by_encounter_avoids_shuffle(
    spark, store, odd_dir, written_plans
):
    def count_encounter_shuffles(plan: str) -> int:
        return len(re.findall(r"Exchange hashpartitioning\(encounter_id", plan))

    encounters, obs = read_tables(spark, store, *PRIMARY_KEYS)
    with settings(spark, NO_BROADCAST_CONF):
        assert "Exchange" not in get_physical_plan(summarise_store(spark, store))
        assert (
            count_encounter_shuffles(
                get_physical_plan(get_vaccinations(obs, encounters))
            )
            == 0
        )
        # The remaining shuffle moves one row per vaccination visit, from the join of vaccines with their dose numbers.
        assert (
            count_encounter_shuffles(
                get_physical_plan(with_care_columns(encounters, obs))
            )
            == 1
        )
        assert (
            count_encounter_shuffles(
                get_physical_plan(
                    with_care_columns(*read_tables(spark, odd_dir, *PRIMARY_KEYS))
                )
            )
            == 3
        )
        JOBS["activity_report"](spark, [store, odd_dir])
    assert count_encounter_shuffles("".join(written_plans)) == 0


def test_store_is_append_only_and_ignores_uncommitted_deliveries(
    spark, tmp_path, monkeypatch
):
    early_visit = encounter(1, 2)
    late_visit = encounter(2, 4, voided=1)
    orphan_obs = make_observation(12, early_visit, 7, encounter_id=None)

    def load_delivery(
        name: str, encounters: list[dict], obs: list[dict]
    ) -> list[tuple]:
        tables = read_tables(
            spark,
            write_tables(tmp_path / name, encounters=encounters, obs=obs),
            *PRIMARY_KEYS
        )
        return rows(add_delivery(tmp_path / "store", *tables))

    assert load_delivery(
        "first", [early_visit], [make_observation(10, late_visit, 9)]
    ) == [(1, "encounters", 1, 0), (1, "obs", 1, 0)]
    assert rows(summarise_store(spark, tmp_path / "store")) == [
        (1, 2, 1, 0, 1, 0, []),
        (2, *[None] * 4, 1, [9]),
    ]
    files_before = snapshot_files(tmp_path / "store")

    second_delivery = [early_visit | {"voided": 1}, late_visit], [
        make_observation(10, early_visit, 1),
        make_observation(11, late_visit, 3),
        orphan_obs,
    ]
    with monkeypatch.context() as patch:
        patch.setattr(Release, "commit", lambda _: None)
        load_delivery("killed", *second_delivery)
    assert load_delivery("second", *second_delivery) == [
        (2, "encounters", 1, 1),
        (2, "obs", 2, 1),
    ]
    assert load_delivery("again", *second_delivery) == [
        (3, "encounters", 0, 2),
        (3, "obs", 0, 3),
    ]
    assert rows(summarise_store(spark, tmp_path / "store")) == [
        (1, 2, 1, 0, 1, 0, []),
        (2, 4, 1, 1, 2, 2, [3, 9]),
    ]
    assert [
        read_as_stored(spark, tmp_path / "store", name).count()
        for name in ("obs", "deliveries")
    ] == [3, 6]
    assert files_before.items() <= snapshot_files(tmp_path / "store").items()


def test_rejects_directory_with_unbucketed_encounters_table(spark, empty_dir, tmp_path):
    encounters, obs = read_tables(spark, empty_dir, *PRIMARY_KEYS)
    replace_table(encounters, tmp_path, "encounters")
    with pytest.raises(FileExistsError):
        add_delivery(tmp_path, encounters, obs)
    with pytest.raises(FileNotFoundError):
        rebucket_encounter_store(spark, tmp_path)


def test_rebucketing_preserves_rows_writes_one_file_per_bucket_and_allows_appends(
    spark, store, tmp_path
):
    store_copy = shutil.copytree(store, tmp_path / "store")
    summary_before = rows(summarise_store(spark, store))
    report_df = rebucket_encounter_store(spark, store_copy, buckets=11)
    assert rows(report_df.drop("row_count")) == [
        ("encounters", 2, 8, 11),
        ("obs", 2, 8, 11),
    ]
    for name in PRIMARY_KEYS:
        (table_dir,) = get_published_table(spark, store_copy, name).folders
        assert len(list(Path(table_dir).glob("*.parquet"))) == 11
        assert rows(read_as_stored(spark, store_copy, name)) == rows(
            read_as_stored(spark, store, name)
        )

    late_visit = encounter(10**9, 2)
    extract_dir = write_tables(
        tmp_path / "late",
        encounters=[late_visit],
        obs=[make_observation(10**9, late_visit, 5089)],
    )
    add_delivery(store_copy, *read_tables(spark, extract_dir, *PRIMARY_KEYS))
    with settings(spark, NO_BROADCAST_CONF):
        summary_df = summarise_store(spark, store_copy)
        assert rows(summary_df) == [
            *summary_before,
            (10**9, 2, 1, 0, 3, 1, [5089]),
        ] and "Exchange" not in get_physical_plan(summary_df)
