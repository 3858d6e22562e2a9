"""Changes between releases of a published table.

Reports are fully rebuilt, and forms can arrive months late. Consumers of the previous report only need the delta.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelens.codes import DEFAULT_RUN_DATE
from carelens.operators.differences import (
    COUNT_DELTA,
    net_changes,
    row_changes,
    value_changes,
)
from carelens.reports import births
from carelens.sources.catalog import (
    StoredTable,
    find_previous_version,
    get_published_table,
    ensure_working_schema,
)
from carelens.sources.storage import resolve_output_dir


def _changed_rows(old: StoredTable | None, new: StoredTable) -> DataFrame:
    """Diff two releases. Use a single scan if they share a bucketed table, since a union would require a shuffle."""
    if old and new.latest.layout.buckets and old.latest.layout == new.latest.layout:
        old_name, new_name = (
            table.enter(ensure_working_schema(new.spark)) for table in (old, new)
        )
        if old_name == new_name:
            delta = new.holds_row().cast("int") - old.holds_row().cast("int")
            changed = new.spark.table(new_name).filter(delta != 0)
            return net_changes(
                changed.select(*new.latest.schema.names, delta.alias(COUNT_DELTA))
            )
    return row_changes(old.read() if old else new.read().limit(0), new.read())


def compare_releases(
    spark: SparkSession,
    data_dir: str,
    table: str,
    key: str | None = None,
    back: int = 1,
) -> DataFrame:
    """List the rows added to and removed from a published table, or the changed values if a key is given.

    `back` is the number of releases to look back, counting only those that wrote this table. The table is treated as
    empty before its first release.
    """
    if back < 1:
        raise ValueError("back must be at least 1.")
    changed = _changed_rows(
        find_previous_version(spark, data_dir, table, back),
        get_published_table(spark, data_dir, table),
    )
    return value_changes(changed, key) if key else changed


def birth_register_amendments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish the birth register and list the values that changed for each child since the previous release."""
    output_dir = resolve_output_dir(spark, output_dir)
    births.birth_register(spark, data_dir, output_dir, run_date)
    return compare_releases(spark, output_dir, births.TABLE, "zeir_id")
