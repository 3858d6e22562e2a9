"""Pipeline that runs the repair jobs on the record system's tables in sequence and builds reports from the result."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, least, lit

from carelens.codes import DEFAULT_RUN_DATE, DEFAULT_RUN_TIME
from carelens.dimensions.places import UNKNOWN_LOCATION_ID
from carelens.operators.rows import union_all
from carelens.plans.progress import run_resumably
from carelens.quality.backfill import backfill_encounter_locations
from carelens.quality.duplicates import void_duplicate_encounters
from carelens.quality.photos import upsert_photo_attributes
from carelens.reports import activity, encounters, registrations
from carelens.sources.catalog import read_published
from carelens.sources.sinks import replace_table
from carelens.sources.storage import resolve_output_dir, stage_scope
from carelens.sources.tables import flatten_sources, read_tables


def repair_steps(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    run_date: date,
    run_time: datetime,
) -> dict[str, Callable[[], object]]:
    """Return the repair and report steps. No step reads its own output, so each is idempotent on retry."""
    voided_dir = f"{work_dir}/voided"
    repaired_sources = flatten_sources(work_dir, data_dir)
    return {
        "void_duplicates": lambda: void_duplicate_encounters(
            spark, data_dir, voided_dir, run_time
        ),
        "backfill_locations": lambda: backfill_encounter_locations(
            spark, flatten_sources(voided_dir, data_dir), work_dir
        ),
        "attach_photos": lambda: upsert_photo_attributes(spark, data_dir, work_dir),
        "activity_report": lambda: activity.activity_report(
            spark, repaired_sources, work_dir, run_date
        ),
        "encounter_report": lambda: encounters.encounter_report(
            spark, repaired_sources, work_dir
        ),
        "registration_report": lambda: registrations.registration_report(
            spark, repaired_sources, work_dir
        ),
    }


def compare_by_facility(
    before: DataFrame, after: DataFrame, facility_col: str
) -> DataFrame:
    """Count the rows in two versions of a report, and the rows unchanged between them, per facility."""
    versions = union_all(
        [
            before.withColumn("is_before", lit(True)),
            after.withColumn("is_after", lit(True)),
        ]
    )
    row_counts = versions.groupBy(*before.columns).agg(
        count("is_before").alias("before"), count("is_after").alias("after")
    )
    return row_counts.groupBy(
        coalesce(facility_col, lit(UNKNOWN_LOCATION_ID)).alias("facility_id")
    ).agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        F.sum(least("before", "after")).alias("rows_unchanged"),
    )


@stage_scope()
def repair_and_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Void duplicates, backfill locations and attach photos, then rebuild the reports and list changes per facility.

    The repaired `encounters` and `persons` tables stay in the output directory. Other jobs can use them by listing it
    ahead of the input directory in their sources. An interrupted run resumes at its first incomplete step.
    """
    work_dir = resolve_output_dir(spark, output_dir)
    steps = repair_steps(spark, data_dir, work_dir, run_date, run_time)
    run_resumably(
        spark, steps, f"{work_dir}/_repair_runs", [data_dir, run_date, run_time]
    )

    def read_original_tables(inputs: tuple[str, ...]) -> list[DataFrame]:
        return read_tables(spark, data_dir, *inputs)

    def compare_report(
        report: str, before: DataFrame, table: str, facility_col: str
    ) -> DataFrame:
        comparison = compare_by_facility(
            before, read_published(spark, work_dir, table), facility_col
        )
        return comparison.select(lit(report).alias("report"), "*")

    activity_before = activity.build_activity_report(
        *read_original_tables(activity.INPUTS), run_date
    )
    encounters_before = encounters.build_encounter_report(
        *read_original_tables(encounters.INPUTS)
    )
    registrations_before = registrations.build_registration_report(
        *read_original_tables(registrations.INPUTS)
    )
    comparisons = [
        compare_report(
            "activity_report", activity_before, activity.TABLE, "location_id"
        ),
        compare_report(
            "encounter_report", encounters_before, encounters.TABLE, "fac_id"
        ),
        compare_report(
            "registration_report",
            registrations_before,
            registrations.TABLE,
            "facility_id",
        ),
    ]
    return replace_table(union_all(comparisons), work_dir, "repair_effects")
