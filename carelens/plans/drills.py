"""Recovery drills that interrupt and rerun real pipelines to verify recovery on a new cluster or storage system."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from carelens.codes import DEFAULT_RUN_DATE
from carelens.plans.archive import ARCHIVED_TABLES, archive_reports, archived_dates
from carelens.plans.nightly import nightly_run, run_steps
from carelens.sources.storage import resolve_output_dir


def restart_drill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    stop_after: str = "visit_report",
) -> DataFrame:
    """Stop the nightly run after a given step, resume it, and list the resulting exports."""
    output_dir = resolve_output_dir(spark, output_dir)
    run_steps(spark, data_dir, output_dir, run_date, stop_after)
    return nightly_run(spark, data_dir, output_dir, run_date)


def archive_drill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Archive the reports for the day before the run date and then twice for the run date, and list the snapshots.

    Requires an empty archive, since it would overwrite the previous day's snapshot in a production archive.
    """
    archive_dir = resolve_output_dir(spark, output_dir)
    if any(archived_dates(spark, archive_dir, table) for table in ARCHIVED_TABLES):
        raise FileExistsError(f"{archive_dir} already holds an archive")
    for snapshot_date in (run_date - timedelta(days=1), run_date):
        archive_reports(spark, data_dir, archive_dir, snapshot_date)
    return archive_reports(spark, data_dir, archive_dir, run_date)
