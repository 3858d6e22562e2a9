"""Partitioned tables, where a change rewrites only the affected partitions.

Spark's dynamic partition overwrite replaces partitions one at a time, so a job killed midway could lose one.
The new partitions of all tables are therefore first published under `_changes`. They are then copied into place, an
idempotent step that can be retried until it succeeds, and the change is marked as applied.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from carelens.operators.joins import broadcast_if_small
from carelens.sources.catalog import (
    TableLayout,
    StoredTable,
    get_published_table,
    get_published_tables,
)
from carelens.sources.publishing import Release
from carelens.sources.sinks import write_tables
from carelens.sources.storage import exists, list_partition_values, touch

PARTITION_COLUMN = "part"
PARTITIONED_LAYOUT = TableLayout(part_key=PARTITION_COLUMN)


class PendingChangeError(RuntimeError):
    """Raised when a change is not fully applied, so partitions may be stale, updated or missing."""


def assign_range_partitions(
    df: DataFrame,
    key: str,
    rows_per_partition: int,
    min_partitions: int = 1,
    first_part: int = 0,
) -> DataFrame:
    """Add a `part` column by range partitioning on `key`. Sizes are roughly equal regardless of key distribution."""
    num_partitions = max(math.ceil(df.count() / rows_per_partition), min_partitions)
    return df.repartitionByRange(num_partitions, key).withColumn(
        PARTITION_COLUMN, spark_partition_id() + first_part
    )


def _partitioned_table_folder(spark: SparkSession, root: str, name: str) -> str:
    version = get_published_table(spark, root, name).latest
    if version.layout != PARTITIONED_LAYOUT:
        raise ValueError(f"{name} in {root} is not divided into parts.")
    return version.folder


def list_stored_partitions(spark: SparkSession, root: str, name: str) -> list[int]:
    return sorted(
        map(
            int,
            list_partition_values(
                spark, _partitioned_table_folder(spark, root, name), PARTITION_COLUMN
            ),
        )
    )


def collect_partition_ids(df: DataFrame) -> list[int]:
    return [
        partition_id
        for (partition_id,) in df.select(PARTITION_COLUMN).distinct().collect()
    ]


def build_updated_partitions(
    target: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    """Return all rows of the affected partitions with `updates` upserted by `key`. Other partitions are not read."""
    affected_partitions = target.filter(
        col(PARTITION_COLUMN).isin(collect_partition_ids(updates))
    )
    unchanged = affected_partitions.join(
        broadcast_if_small(updates.select(key)), key, "left_anti"
    )
    return updates.select(target.columns).unionByName(unchanged)


def _latest_change_id(spark: SparkSession, root: str) -> int:
    return max(
        map(int, list_partition_values(spark, f"{root}/_changes", "change")), default=0
    )


def overwrite_partitions(
    spark: SparkSession, root: str, partitions_by_table: Mapping[str, DataFrame]
) -> None:
    """Overwrite or add the partitions present in each table's DataFrame, leaving all other files untouched.

    The input must have been read after `apply_pending_change`. Only one job may modify partitions in `root` at a time.
    """
    with Release(
        spark, f"{root}/_changes/change={_latest_change_id(spark, root) + 1}"
    ) as pending:
        write_tables(pending, partitions_by_table)
    apply_pending_change(spark, root)
    pending.discard()


def _get_pending_change(
    spark: SparkSession, root: str
) -> tuple[str, dict[str, StoredTable]]:
    """Return the latest change's directory and pending tables. An applied or uncommitted change has none."""
    change_dir = f"{root}/_changes/change={_latest_change_id(spark, root)}"
    return change_dir, (
        {}
        if exists(spark, f"{change_dir}/_applied")
        else get_published_tables(spark, change_dir)
    )


def apply_pending_change(spark: SparkSession, root: str) -> None:
    """Copy the latest change's partitions into the target tables, unless it has already been applied."""
    change_dir, pending_tables = _get_pending_change(spark, root)
    for name, table in pending_tables.items():
        writer = (
            table.read()
            .hint("rebalance", PARTITION_COLUMN)
            .write.option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(
            _partitioned_table_folder(spark, root, name),
            "overwrite",
            partitionBy=PARTITION_COLUMN,
        )
    if pending_tables:
        touch(spark, f"{change_dir}/_applied")


def require_no_pending_change(spark: SparkSession, root: str) -> None:
    if _get_pending_change(spark, root)[1]:
        raise PendingChangeError(
            f"The tables in {root} are being changed. If that job was stopped, run it again."
        )
