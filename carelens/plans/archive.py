"""Compressed snapshots of the report tables by run date, so that any day's published figures can be restored."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit, regexp_extract
from pyspark.sql.types import StructType

from carelens.codes import DEFAULT_RUN_DATE
from carelens.documents.parsing import read_documents
from carelens.documents.views import Register
from carelens.operators.rows import literal_rows, union_all
from carelens.reports import births, visits
from carelens.sources.catalog import get_published_tables, read_published
from carelens.sources.publishing import list_committed_releases, list_published_folders
from carelens.sources.sinks import replace_tables
from carelens.sources.storage import (
    list_partition_values,
    resolve_output_dir,
    read_parquet,
    stage_scope,
)
from carelens.sources.tables import read_tables

# Maps each archived table to its event date column.
ARCHIVED_TABLES = {visits.TABLE: "encounter_date", births.TABLE: "date_of_birth"}


def _snapshot_name(table: str, run_date: date) -> str:
    return f"{table}/run_date={run_date.isoformat()}"


def archive_tables(
    tables: Mapping[str, DataFrame], archive_dir: str, run_date: date
) -> None:
    """Write a snapshot of each table, overwriting only the `run_date` partition, even if the new snapshot is empty."""
    replace_tables(
        {_snapshot_name(name, run_date): table for name, table in tables.items()},
        archive_dir,
        compression="gzip",
    )


def _list_snapshot_folders(
    spark: SparkSession, archive_dir: str, table: str
) -> dict[date, str]:
    dates = map(
        date.fromisoformat,
        list_partition_values(spark, f"{archive_dir}/{table}", "run_date"),
    )
    releases = list_committed_releases(spark, archive_dir)
    published = {
        day: list_published_folders(
            spark, archive_dir, _snapshot_name(table, day), releases
        )
        for day in dates
    }
    return {day: folders[-1] for day, folders in published.items() if folders}


def archived_dates(spark: SparkSession, archive_dir: str, table: str) -> list[date]:
    """Return the run dates for which the archive has a complete snapshot of a table."""
    return list(_list_snapshot_folders(spark, archive_dir, table))


def restore_table(
    spark: SparkSession, archive_dir: str, table: str, run_date: date
) -> DataFrame:
    """Read a table's archived snapshot for a run date."""
    return read_published(spark, archive_dir, _snapshot_name(table, run_date))


def archive_inventory(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the rows and distinct children in every archived snapshot, including empty ones."""
    folders = {
        table: _list_snapshot_folders(spark, archive_dir, table)
        for table in ARCHIVED_TABLES
    }
    snapshots = [
        {"table_name": table, "run_date": run_date}
        for table in folders
        for run_date in folders[table]
    ]
    run_date = regexp_extract("_metadata.file_path", r".*/run_date=([^/]+)/", 1).cast(
        "date"
    )
    archived_dfs = [
        read_parquet(
            spark, *folders[table].values(), schema=StructType.fromDDL("zeir_id string")
        ).withColumns(
            {"table_name": lit(table), "run_date": run_date, "is_row": lit(True)}
        )
        for table in ARCHIVED_TABLES
    ]
    return (
        union_all([literal_rows(spark, snapshots), *archived_dfs])
        .groupBy("table_name", "run_date")
        .agg(
            count("is_row").alias("row_count"),
            count_distinct("zeir_id").alias("children"),
        )
    )


def build_archived_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    register = Register.from_documents(
        read_documents(spark, data_dir, *visits.DOCUMENTS)
    )
    locations, staff, concept_names = read_tables(
        spark, data_dir, "locations", "staff", "concept_names"
    )
    return {
        visits.TABLE: visits.build_visit_report(register, locations, staff),
        births.TABLE: births.build_birth_register(
            register, locations, staff, concept_names
        ),
    }


@stage_scope()
def archive_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Archive the visit report and the birth register under the run date, and list all snapshots in the archive."""
    archive_dir = resolve_output_dir(spark, output_dir)
    archive_tables(build_archived_reports(spark, data_dir), archive_dir, run_date)
    return archive_inventory(spark, archive_dir)


def published_inventory(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the row count, distinct child count and latest date per facility for both published tables."""
    published = get_published_tables(spark, output_dir)
    return union_all(
        published[table]
        .read()
        .groupBy(
            lit(table).alias("table_name"),
            coalesce("facility_name", lit("")).alias("facility_name"),
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("zeir_id").alias("children"),
            F.max(date_col).alias("last_date"),
        )
        for table, date_col in ARCHIVED_TABLES.items()
    )


def restore_archived_reports(
    spark: SparkSession, data_dir: str, run_date: date, output_dir: str | None = None
) -> DataFrame:
    """Republish the visit report and the birth register from the archive, and return a summary per facility.

    `data_dir` is the archive directory. Both tables are replaced atomically. Raises `FileNotFoundError` if either
    snapshot is missing for the run date.
    """
    for table in ARCHIVED_TABLES:
        if run_date not in archived_dates(spark, data_dir, table):
            raise FileNotFoundError(f"{data_dir} has no copy of {table} for {run_date}")
    output_dir = resolve_output_dir(spark, output_dir)
    replace_tables(
        {
            table: restore_table(spark, data_dir, table, run_date)
            for table in ARCHIVED_TABLES
        },
        output_dir,
    )
    return published_inventory(spark, output_dir)
