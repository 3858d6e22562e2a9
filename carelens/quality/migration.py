"""Migrate an imported concept dictionary to the newer schema with audit columns, and append batches to it."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from carelens.codes import DEFAULT_RUN_TIME, SYSTEM_USER_ID
from carelens.functions.dates import time_literal
from carelens.operators.checks import require_primary_key
from carelens.operators.joins import mark_matches
from carelens.sources.sinks import replace_table, replace_tables
from carelens.sources.storage import resolve_output_dir
from carelens.sources.tables import SchemaMismatchError, read_as_stored

TABLE = "concept_names"
REQUIRED_COLUMNS = ("concept_name_id", "name", "locale")

# Column metadata key that holds the column's default value. The metadata is persisted in Parquet files.
_DEFAULT_METADATA_KEY = "carelens.default"


@dataclass(frozen=True)
class NewColumn:
    """A column to add and its default: a constant, or the migration time if `stamped` is set."""

    name: str
    data_type: str
    default: object = None
    stamped: bool = False

    def value(self, migration_time: datetime) -> Column:
        return (
            time_literal(migration_time) if self.stamped else lit(self.default)
        ).cast(self.data_type)


DATE_CREATED = NewColumn("date_created", "timestamp_ntz", stamped=True)
AUDIT_COLUMNS = (
    NewColumn("changed_by", "int", SYSTEM_USER_ID),
    NewColumn("date_changed", "timestamp_ntz", stamped=True),
)

# Columns that the newer schema adds to each dictionary table.
DICTIONARY_COLUMNS = {
    "concept_classes": AUDIT_COLUMNS,
    "concept_name_tags": AUDIT_COLUMNS,
    "concept_names": AUDIT_COLUMNS,
    "concept_reference_sources": (*AUDIT_COLUMNS, NewColumn("unique_id", "string")),
}


def migrate(
    table: DataFrame,
    migration_time: datetime,
    columns: Sequence[NewColumn] = AUDIT_COLUMNS,
) -> DataFrame:
    """Add and backfill missing columns, and store their defaults in the schema metadata for later loads.

    Existing values and defaults are preserved, so the migration is idempotent.
    """
    table = table.withColumns(
        {
            column.name: column.value(migration_time)
            for column in columns
            if column.name not in table.columns
        }
    )
    for column in (DATE_CREATED, *columns):
        if (
            column.name in table.columns
            and _DEFAULT_METADATA_KEY not in table.schema[column.name].metadata
        ):
            default = {
                "value": (
                    migration_time.isoformat() if column.stamped else column.default
                ),
                "stamped": column.stamped,
            }
            table = table.withMetadata(
                column.name, {_DEFAULT_METADATA_KEY: json.dumps(default)}
            )
    return table


def with_defaults(
    batch: DataFrame, schema: StructType, load_time: datetime | None = None
) -> DataFrame:
    """Conform a batch to a migrated table's schema, filling missing columns with defaults and keeping existing nulls.

    Audit timestamps default to `load_time` if it is given, otherwise to the migration time.
    """

    def get_default_value(field: StructField) -> Column:
        default = json.loads(field.metadata.get(_DEFAULT_METADATA_KEY, "{}"))
        value = (
            time_literal(load_time)
            if load_time and default.get("stamped")
            else lit(default.get("value"))
        )
        return value.cast(field.dataType)

    missing_columns = {
        field.name: get_default_value(field)
        for field in schema
        if field.name not in batch.columns
    }
    return batch.withColumns(missing_columns).to(schema)


def append_batch(
    batch: DataFrame, dictionary_dir: str, load_time: datetime | None = None
) -> DataFrame:
    """Append a batch to the migrated `concept_names` in `dictionary_dir`, and return the updated table.

    Rows whose ID already exists are quarantined in `concept_names_set_aside`. A failed or rejected load changes nothing.
    """
    if missing_columns := [
        column for column in REQUIRED_COLUMNS if column not in batch.columns
    ]:
        raise SchemaMismatchError(f"The delivery lacks {', '.join(missing_columns)}")
    existing = read_as_stored(batch.sparkSession, dictionary_dir, TABLE)
    primary_key = REQUIRED_COLUMNS[0]
    marked = mark_matches(
        with_defaults(batch, existing.schema, load_time),
        existing,
        [primary_key],
        "is_stored",
    )
    tables = {
        TABLE: existing.unionByName(marked.filter("NOT is_stored").drop("is_stored")),
        f"{TABLE}_set_aside": marked.filter("is_stored").drop("is_stored"),
    }
    return replace_tables(
        tables,
        dictionary_dir,
        lambda written_tables: require_primary_key(
            written_tables[TABLE].read(), primary_key
        ),
    )[TABLE]


def migrate_concept_names(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    table: str = TABLE,
    columns: Sequence[NewColumn] | None = None,
) -> DataFrame:
    """Write `concept_names`, or another dictionary table, with audit columns added and backfilled."""
    # Read the extract with its stored schema, because it may already have some of the new columns.
    extract = read_as_stored(spark, data_dir, table)
    migrated = migrate(
        extract, run_time, DICTIONARY_COLUMNS[table] if columns is None else columns
    )
    return replace_table(migrated, resolve_output_dir(spark, output_dir), table)


def load_concept_names(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    load_time: datetime | None = None,
) -> DataFrame:
    """Append the concept names in `data_dir` to the migrated table in `output_dir`, applying its column defaults."""
    return append_batch(read_as_stored(spark, data_dir, TABLE), output_dir, load_time)
