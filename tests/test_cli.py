from datetime import date

from carelens.cli import build_parser, main
from carelens.jobs import JOBS
from carelens.sources.catalog import read_published
from tests.support import assert_matches_expected_sql, rows


def test_every_job_is_a_documented_command():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_parses_typed_options_and_defaults_run_date_to_today():
    parser = build_parser()
    args = parser.parse_args(
        ["activity_report", "in", "--run-date", "2019-06-30", "--match-on-date"]
    )
    assert (args.run_date, args.match_on_date) == (date(2019, 6, 30), True)
    assert (
        abs((parser.parse_args(["nightly_run", "in"]).run_date - date.today()).days)
        <= 1
    )


def test_publishes_result_when_job_writes_no_output(spark, odd_dir, tmp_path):
    main(["location_export", odd_dir, "--output-dir", str(tmp_path), "--leaf-tag", "2"])
    assert_matches_expected_sql(
        read_published(spark, tmp_path, "location_export"), odd_dir, "location_export"
    )


def test_reads_secret_from_file(spark, odd_dir, tmp_path):
    # Dummy secret used only in this test.
    (tmp_path / "secret").write_text("made-up\n")
    main(
        [
            "client_id_mapping",
            odd_dir,
            "--output-dir",
            str(tmp_path),
            "--secret-file",
            str(tmp_path / "secret"),
        ]
    )
    expected = JOBS["client_id_mapping"](spark, odd_dir, secret="made-up")
    assert rows(read_published(spark, tmp_path, "client_id_mapping")) == rows(expected)
