"""Sinks for stored tables and CSV exports. Each output is a directory that executors write in parallel."""

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from carelens.operators.checks import (
    KeyViolationError,
    RowCounter,
    not_null_rules,
    require_primary_key,
)
from carelens.operators.rows import shuffle_partitions
from carelens.sources.catalog import (
    TableLayout,
    StoredTable,
    Version,
    ensure_working_schema,
)
from carelens.sources.publishing import Release, list_published_folders
from carelens.sources.storage import literal_pattern, qualify_path, is_small_file_source

_CONCURRENT_WRITES = 8
_FEW_BUCKETS, _BUCKET_BYTES = 8, 128 * 1024 * 1024

# RFC 4180: quotes are doubled and whitespace is preserved. Null is an empty field and an empty string is "".
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
}


@dataclass(frozen=True)
class TableWrite:
    """Rows to write and their layout. Overwrites the table, or appends to it if `adds` is set.

    Each of the `rules` is a predicate that is true for violating rows. Violations are counted but still written.
    """

    rows: DataFrame
    layout: TableLayout = TableLayout()
    rules: Mapping[str, Column] = field(default_factory=dict)
    adds: bool = False


# Pass a callable to defer building a table when building it triggers Spark jobs.
Writable = DataFrame | TableWrite | Callable[[], TableWrite]


def choose_bucket_count(source_df: DataFrame) -> int:
    """Return a small fixed bucket count for a small source, otherwise the session's shuffle partition count."""
    return (
        _FEW_BUCKETS
        if is_small_file_source(source_df, _FEW_BUCKETS * _BUCKET_BYTES, 1024)
        else shuffle_partitions(source_df)
    )


def _write_version(table: TableWrite, path: str, options: Mapping[str, str]) -> Version:
    df = table.rows
    spark = table.rows.sparkSession
    bucket_key = table.layout.bucket_key
    num_buckets = table.layout.buckets
    if bucket_key:
        # Each task writes one file per bucket it holds, so send each bucket to a single task unless it is skewed.
        df = (
            df.withColumn("_bucket", pmod(F.hash(bucket_key), num_buckets))
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
    counter = RowCounter(df, table.rules)
    writer = counter.rows.write.options(**options)
    if bucket_key:
        # Bucketed writes must go through the catalog. The table is external, so dropping it keeps the files.
        temp_table = f"{ensure_working_schema(spark)}.writing_{uuid.uuid4().hex}"
        writer.bucketBy(num_buckets, bucket_key).sortBy(bucket_key).saveAsTable(
            temp_table, "parquet", path=qualify_path(spark, path)
        )
        spark.sql(f"DROP TABLE {temp_table}")
    else:
        writer.parquet(path, partitionBy=table.layout.part_key)
    version = Version(
        path,
        table.rows.schema,
        table.layout,
        table.adds,
        counter.row_count,
        counter.broken_rules,
    )
    version.save(spark)
    return version


def write_tables(
    release: Release, tables: Mapping[str, Writable], **options: str
) -> dict[str, StoredTable]:
    """Write each table to a release once, running writes concurrently so small tables don't leave the cluster idle.

    Callables are evaluated in order on the caller's thread while earlier tables are being written.
    """

    def write_table(name: str, table: DataFrame | TableWrite) -> Version:
        return _write_version(
            table if isinstance(table, TableWrite) else TableWrite(table),
            release.draft(name),
            options,
        )

    resolved_tables = (
        (name, table() if callable(table) else table) for name, table in tables.items()
    )
    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(release.spark)(write_table), *args)
            for args in resolved_tables
        ]
    return {
        name: StoredTable(release.spark, (future.result(),))
        for name, future in zip(tables, futures)
    }


def replace_tables(
    tables: Mapping[str, Writable],
    output_dir: str,
    validate: Callable[[dict[str, StoredTable]], None] | None = None,
    **options: str,
) -> dict[str, DataFrame]:
    """Publish typed tables in one release and return them as stored. The first table must not be a callable.

    Publishing is atomic: nothing changes if a write fails, `validate` raises on the output, or the job is killed.
    """
    first_table = next(iter(tables.values()))
    with Release(
        (
            first_table.rows if isinstance(first_table, TableWrite) else first_table
        ).sparkSession,
        output_dir,
    ) as release:
        written_tables = write_tables(release, tables, **options)
        if validate:
            validate(written_tables)
    return {name: table.read() for name, table in written_tables.items()}


def replace_table(
    table: DataFrame | TableWrite, output_dir: str, name: str
) -> DataFrame:
    """Publish a single table with `replace_tables`."""
    return replace_tables({name: table}, output_dir)[name]


def replace_keyed_table(
    df: DataFrame, output_dir: str, name: str, primary_key: str
) -> DataFrame:
    """Like `replace_table`, but raise and keep the existing data if the primary key has nulls or duplicates."""

    def validate_primary_key(written_tables: Mapping[str, StoredTable]) -> None:
        if null_count := sum(written_tables[name].latest.broken_rules.values()):
            raise KeyViolationError(
                f"{primary_key} must never be null, but is in {null_count} rows"
            )
        require_primary_key(written_tables[name].read(), primary_key)

    return replace_tables(
        {name: TableWrite(df, rules=not_null_rules(primary_key))},
        output_dir,
        validate_primary_key,
    )[name]


def dated_name(name: str, run_date: date) -> str:
    return f"{name}_{run_date:%d_%m_%Y}"


def select_with_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Select the given columns in order, aliased to their display names."""
    return df.select(*[col(column).alias(header) for column, header in headers.items()])


def export_csv(df: DataFrame, output_dir: str, name: str) -> None:
    """Overwrite a CSV export. Every part file has a header; for sorted input, file name order is the sort order."""
    with Release(df.sparkSession, output_dir) as release:
        df.write.options(**_CSV_FORMAT).csv(release.draft(name))


def export_folder(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the directory of an export's latest published version."""
    if published_dirs := list_published_folders(spark, output_dir, name):
        return published_dirs[-1]
    raise FileNotFoundError(f"No export {name} was published in {output_dir}")


def read_export(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a CSV export as string columns, distinguishing nulls from empty strings."""
    # Spark reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
    return spark.read.options(
        **_CSV_FORMAT, multiLine=True, lineSep="\n", nullValue="\uffff"
    ).csv(literal_pattern(export_folder(spark, output_dir, name)))
