"""The nightly run: refresh the views, publish the three document-side reports, and archive them."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from carelens.codes import DEFAULT_RUN_DATE
from carelens.documents.parsing import read_documents
from carelens.documents.views import Register, store_views
from carelens.operators.rows import union_all
from carelens.plans.archive import ARCHIVED_TABLES, archive_tables
from carelens.plans.progress import run_resumably
from carelens.reports import births, stock, visits
from carelens.sources.catalog import read_published
from carelens.sources.sinks import dated_name, read_export
from carelens.sources.storage import resolve_output_dir
from carelens.sources.tables import read_validated

INPUTS = ("doc_store", "stock_moves", "locations", "staff", "concept_names")
STEPS = ("views", "visit_report", "birth_register", "stock_report", "archive")


def run_steps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_date: date,
    stop_after: str | None = None,
) -> list[str]:
    """Run the pending nightly steps through `stop_after`, and return the names of the steps executed.

    Each step overwrites its outputs and then writes a completion marker, so a run can be restarted after a failure at
    any point. Inputs are validated first, so an invalid extract leaves the previous reports in place.
    """
    steps = _actions(spark, data_dir, output_dir, run_date)
    return run_resumably(
        spark, steps, f"{output_dir}/_runs", [data_dir, run_date], stop_after
    )


def _actions(
    spark: SparkSession, data_dir: str, output_dir: str, run_date: date
) -> dict[str, Callable[[], object]]:
    _, stock_moves, locations, staff, concept_names = [
        read_validated(spark, data_dir, name) for name in INPUTS
    ]
    views_dir = f"{output_dir}/views"

    def refresh_views():
        store_views(read_documents(spark, data_dir), views_dir)

    def run_visit_report():
        report = visits.build_visit_report(
            Register.from_views(spark, views_dir), locations, staff
        )
        visits.publish_visit_report(report, output_dir, run_date)

    def run_birth_register():
        report = births.build_birth_register(
            Register.from_views(spark, views_dir), locations, staff, concept_names
        )
        births.publish_birth_register(report, output_dir, run_date)

    def run_stock_report():
        stock.publish_stock_report(
            stock.build_stock_report(stock_moves, staff, locations), output_dir
        )

    def archive_outputs():
        tables = {
            name: read_published(spark, output_dir, name) for name in ARCHIVED_TABLES
        }
        archive_tables(tables, f"{output_dir}/archive", run_date)

    return dict(
        zip(
            STEPS,
            (
                refresh_views,
                run_visit_report,
                run_birth_register,
                run_stock_report,
                archive_outputs,
            ),
        )
    )


def export_inventory(spark: SparkSession, output_dir: str, run_date: date) -> DataFrame:
    """Read back the run's three CSV exports and return their row and column counts."""
    export_names = {
        "visit_report": dated_name(visits.EXPORT, run_date),
        "birth_register": dated_name(births.EXPORT, run_date),
        "stock_report": stock.EXPORT,
    }
    exports = {
        report: read_export(spark, output_dir, name)
        for report, name in export_names.items()
    }
    return union_all(
        export.agg(
            lit(report).alias("report"),
            lit(export_names[report]).alias("export_name"),
            count("*").alias("row_count"),
            lit(len(export.columns)).alias("column_count"),
        )
        for report, export in exports.items()
    )


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Refresh the views, then publish and archive the document-side reports, resuming the run if it was interrupted."""
    output_dir = resolve_output_dir(spark, output_dir)
    run_steps(spark, data_dir, output_dir, run_date)
    return export_inventory(spark, output_dir, run_date)
