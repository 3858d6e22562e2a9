"""Test failure recovery and reruns of the nightly pipeline and the archive."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carelens.plans import archive, drills, nightly
from carelens.reports import births
from carelens.sources.catalog import read_published
from carelens.sources.tables import SchemaMismatchError
from tests.support import assert_matches_expected_sql, make_df, rows, write_tables

NIGHT = date(2019, 6, 30)
NEXT_NIGHT = date(2019, 7, 1)


def test_run_resumes_from_failed_step_without_data_loss(
    spark, odd_dir, tmp_path, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("the storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(births, "export_csv", raise_storage_error)
        nightly.run_steps(spark, odd_dir, tmp_path, NIGHT)
    assert nightly.run_steps(spark, odd_dir, tmp_path, NIGHT) == [
        "birth_register",
        "stock_report",
        "archive",
    ]

    for table, report in {
        "facility_encounters": "visit_report",
        "birth_registration": "birth_register",
    }.items():
        assert_matches_expected_sql(
            read_published(spark, tmp_path, table), odd_dir, report
        )
        assert_matches_expected_sql(
            archive.restore_table(spark, f"{tmp_path}/archive", table, NIGHT),
            odd_dir,
            report,
        )


def test_resumes_only_latest_unfinished_run_with_same_arguments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        nightly, "_actions", lambda *_: dict.fromkeys(nightly.STEPS, lambda: None)
    )

    def run_and_get_first_step(data_dir="in", run_date=NIGHT, stop_after=None):
        return nightly.run_steps(spark, data_dir, tmp_path, run_date, stop_after)[0]

    assert run_and_get_first_step(stop_after="views") == "views"
    assert run_and_get_first_step() == "visit_report"
    assert run_and_get_first_step(stop_after="views") == "views"
    assert run_and_get_first_step(run_date=NEXT_NIGHT, stop_after="views") == "views"
    assert run_and_get_first_step(stop_after="views") == "views"
    assert run_and_get_first_step(data_dir="another") == "views"


def test_schema_mismatch_fails_before_writing_output(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    pq.write_table(
        pa.table({"stock_id": ["only column"]}), f"{data_dir}/stock_moves.parquet"
    )
    with pytest.raises(SchemaMismatchError):
        nightly.nightly_run(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_archive_rerun_overwrites_only_its_run_date_even_with_empty_input(
    spark, tmp_path
):
    def write_snapshot(run_date, *zeir_ids):
        df = make_df(spark, [(zeir_id,) for zeir_id in zeir_ids], "zeir_id string")
        archive.archive_tables(
            dict.fromkeys(archive.ARCHIVED_TABLES, df), tmp_path, run_date
        )

    write_snapshot(NIGHT, "Z1", "Z1", None)
    write_snapshot(NEXT_NIGHT, "Z2")
    write_snapshot(NEXT_NIGHT)
    assert rows(archive.archive_inventory(spark, tmp_path)) == [
        (table, *snapshot)
        for table in sorted(archive.ARCHIVED_TABLES)
        for snapshot in ((NIGHT, 3, 1), (NEXT_NIGHT, 0, 0))
    ]
    assert all(path.name.endswith(".gz.parquet") for path in tmp_path.rglob("part-*"))


def test_archive_drill_rejects_existing_archive(spark, empty_dir, tmp_path):
    assert (
        rows(
            archive.archive_reports(spark, empty_dir, tmp_path, NIGHT),
            "run_date",
            "row_count",
        )
        == [(NIGHT, 0)] * 2
    )
    with pytest.raises(FileExistsError):
        drills.archive_drill(spark, empty_dir, tmp_path, NEXT_NIGHT)
