"""Repair the record system's stored tables in place.

Each repair computes its changes from the result of the previous one. Inserted rows go into new partitions, and only
existing partitions that contain an updated row are rewritten. A repair's data and log entries are committed together.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    lit,
    min_by,
    split,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from carelens.codes import DEFAULT_RUN_TIME, AttributeType
from carelens.documents.views import event_view
from carelens.functions.lists import entries, last_entry
from carelens.identity.merging import merge_persons, find_duplicate_registrations
from carelens.operators.joins import broadcast_if_small, join_dimension, sparse_join
from carelens.operators.rows import literal_rows, empty_dataframe, union_all
from carelens.quality.backfill import FALLBACKS, backfill_locations
from carelens.quality.duplicates import find_unmatched_duplicates, build_void_columns
from carelens.quality.photos import upsert_photos
from carelens.quality.replay import SET_ASIDE_TABLE, prepare_replay
from carelens.sources.catalog import find_published_table, read_published
from carelens.sources.parts import (
    PARTITIONED_LAYOUT,
    PARTITION_COLUMN,
    assign_range_partitions,
    apply_pending_change,
    collect_partition_ids,
    overwrite_partitions,
    list_stored_partitions,
    build_updated_partitions,
)
from carelens.sources.sinks import TableWrite, replace_table, replace_tables
from carelens.sources.storage import materialize, resolve_output_dir, stage_scope
from carelens.sources.tables import flatten_sources, read_table

log = logging.getLogger(__name__)

# Primary key of each table that can be repaired.
PRIMARY_KEYS = {"encounters": "encounter_id", "obs": "obs_id", "persons": "person_id"}

# Audit tables stored alongside the data. Each repair that makes changes uses the same partition ID in both.
CHANGE_LOG = "change_log"
PART_REPORT = "repaired_parts"
RECORD_SCHEMAS = {
    CHANGE_LOG: "job string, row_key string, action string, person_id bigint, old_value string, new_value string",
    PART_REPORT: "job string, table_name string, parts_rewritten int, parts_added int, parts_kept int",
}

# Maps each repair that infers values to the repair that rolls it back.
ROLLBACK_REPAIRS = {"backfill": "unfill", "merge": "unmerge"}
# Columns that a merge can change: these `persons` columns, and the person foreign key in each other table.
_PERSON_DETAILS = ("voided", "identifiers", "relatives")
_PERSON_COLUMNS = {"encounters": "patient_id", "obs": "person_id"}


@dataclass(frozen=True)
class ChangeSet:
    """A repair's change log entries, and its inserted and updated rows keyed by table name."""

    entries: DataFrame
    inserted: Mapping[str, DataFrame]
    updated: Mapping[str, DataFrame]


def _build_log_entries(
    df: DataFrame,
    key_column: str,
    action: Column,
    person_column: str,
    old_value: Column,
    new_value: Column,
) -> DataFrame:
    log_entries = df.select(
        col(key_column).cast("string"),
        action,
        person_column,
        old_value.cast("string"),
        new_value.cast("string"),
    )
    return log_entries.toDF("row_key", "action", "person_id", "old_value", "new_value")


def _dataframes_equal(left: DataFrame, right: DataFrame) -> bool:
    return left.exceptAll(right).union(right.exceptAll(left)).isEmpty()


def _plan_replay(
    spark: SparkSession, store_dir: str, data_dir: str, run_time: datetime
) -> ChangeSet:
    replay = prepare_replay(spark, flatten_sources(store_dir, data_dir), run_time)
    new_encounters = replay.encounters
    quarantine_table = find_published_table(spark, store_dir, SET_ASIDE_TABLE)
    if not quarantine_table or not _dataframes_equal(
        quarantine_table.read(), replay.set_aside
    ):
        replace_table(replay.set_aside, store_dir, SET_ASIDE_TABLE)
    log_entries = _build_log_entries(
        new_encounters,
        "uuid",
        lit("inserted"),
        "patient_id",
        lit(None),
        col("encounter_type"),
    )
    return ChangeSet(
        log_entries, {"encounters": new_encounters, "obs": materialize(replay.obs)}, {}
    )


def _plan_void(
    spark: SparkSession, store_dir: str, data_dir: str, run_time: datetime
) -> ChangeSet:
    encounters = read_published(spark, store_dir, "encounters")
    void_columns = build_void_columns(run_time)
    duplicate_ids = find_unmatched_duplicates(
        encounters, read_table(spark, store_dir, "obs"), event_view(spark, data_dir)
    )
    needs_update = ~struct(*void_columns).eqNullSafe(
        struct(*[value.alias(name) for name, value in void_columns.items()])
    )
    changed = encounters.filter(needs_update).join(
        duplicate_ids, "encounter_id", "left_semi"
    )
    changed = materialize(
        changed.withColumn("old_reason", col("void_reason")).withColumns(void_columns)
    )
    log_entries = _build_log_entries(
        changed,
        "encounter_id",
        lit("updated"),
        "patient_id",
        changed.old_reason,
        changed.void_reason,
    )
    return ChangeSet(log_entries, {}, {"encounters": changed})


def _plan_photo_upsert(
    spark: SparkSession, store_dir: str, data_dir: str, run_time: datetime
) -> ChangeSet:
    persons = read_published(spark, store_dir, "persons")
    photo = last_entry(
        entries(
            "attributes",
            lambda attribute: attribute["attribute_type"] == AttributeType.PHOTO,
        )
    )
    upserted = upsert_photos(
        persons.withColumn("old", photo), read_table(spark, data_dir, "photo_files")
    )
    changed = materialize(upserted.filter(~photo["value"].eqNullSafe(col("old.value"))))
    action = when(col("old").isNull(), "inserted").otherwise("updated")
    log_entries = _build_log_entries(
        changed, "person_id", action, "person_id", col("old.value"), photo["value"]
    )
    return ChangeSet(log_entries, {}, {"persons": changed.to(persons.schema)})


def _get_active_changes(spark: SparkSession, store_dir: str, job: str) -> DataFrame:
    """Return the `row_key` and `original` value of each row that a repair has changed since its last rollback."""
    rollbacks = read_published(spark, store_dir, PART_REPORT).filter(
        col("job") == ROLLBACK_REPAIRS[job]
    )
    first_partition_id = rollbacks.agg(F.max(PARTITION_COLUMN) + 1).first()[0] or 0
    log_entries = read_published(spark, store_dir, CHANGE_LOG).filter(
        (col("job") == job) & (col(PARTITION_COLUMN) >= first_partition_id)
    )
    return log_entries.groupBy("row_key").agg(
        min_by("old_value", PARTITION_COLUMN).alias("original")
    )


def _get_backfilled_encounters(spark: SparkSession, store_dir: str) -> DataFrame:
    backfill_changes = _get_active_changes(spark, store_dir, "backfill")
    return materialize(
        backfill_changes.select(col("row_key").cast("bigint").alias("encounter_id"))
    )


def _plan_backfill(
    spark: SparkSession, store_dir: str, data_dir: str, run_time: datetime
) -> ChangeSet:
    """Plan the location backfill, excluding rows logged as backfilled so that inferred values are never a source."""
    encounters = read_published(spark, store_dir, "encounters")
    backfilled_ids = _get_backfilled_encounters(spark, store_dir)
    original_encounters = encounters.join(
        broadcast_if_small(backfilled_ids), "encounter_id", "left_anti"
    )
    persons = read_table(spark, store_dir, "persons")
    locations = read_table(spark, data_dir, "locations")
    backfilled = backfill_locations(original_encounters, persons, locations).filter(
        col("filled_from").isin(*FALLBACKS)
    )
    changed = materialize(backfilled.select(encounters.columns))
    log_entries = _build_log_entries(
        changed,
        "encounter_id",
        lit("updated"),
        "patient_id",
        lit(None),
        col("location_id"),
    )
    return ChangeSet(log_entries, {}, {"encounters": changed})


def _plan_backfill_rollback(
    spark: SparkSession, store_dir: str, data_dir: str, run_time: datetime
) -> ChangeSet:
    encounters = read_published(spark, store_dir, "encounters")
    backfilled = sparse_join(
        encounters, _get_backfilled_encounters(spark, store_dir), "encounter_id"
    )
    log_entries = _build_log_entries(
        backfilled,
        "encounter_id",
        lit("updated"),
        "patient_id",
        col("location_id"),
        lit(None),
    )
    return ChangeSet(
        log_entries,
        {},
        {"encounters": backfilled.withColumn("location_id", lit(None).cast("bigint"))},
    )


def _build_identity_changes(changed_by_table: Mapping[str, DataFrame]) -> ChangeSet:
    """Build the change set for a merge or its rollback, logging each row under `<table>/<key>`.

    Encounters and obs log their person foreign key, and persons log their `_PERSON_DETAILS` columns as JSON. Each
    changed row must carry its previous value in an extra `old` column.
    """

    def build_table_log(
        table_name: str, person_column: str, old_value: Column, new_value: Column
    ) -> DataFrame:
        keyed = changed_by_table[table_name].withColumn(
            "row_key", concat_ws("/", lit(table_name), PRIMARY_KEYS[table_name])
        )
        return _build_log_entries(
            keyed, "row_key", lit("updated"), person_column, old_value, new_value
        )

    json_values = [
        to_json(details, {"ignoreNullFields": "false"})
        for details in (col("old"), struct(*_PERSON_DETAILS))
    ]
    foreign_key_logs = [
        build_table_log(table_name, person_column, col("old"), col(person_column))
        for table_name, person_column in _PERSON_COLUMNS.items()
    ]
    return ChangeSet(
        union_all(
            [build_table_log("persons", "person_id", *json_values), *foreign_key_logs]
        ),
        {},
        changed_by_table,
    )


def _merge(
    spark: SparkSession, store_dir: str, data_dir: str, run_time: datetime
) -> ChangeSet:
    persons = read_published(spark, store_dir, "persons")
    merge_mapping = materialize(find_duplicate_registrations(persons))
    details = struct(*_PERSON_DETAILS)
    merged = merge_persons(persons.withColumn("old", details), merge_mapping)
    changed_by_table = {
        "persons": materialize(merged.filter(~details.eqNullSafe(col("old"))))
    }
    for table_name, person_column in _PERSON_COLUMNS.items():
        df = read_published(spark, store_dir, table_name)
        matched = join_dimension(
            df,
            merge_mapping.withColumnRenamed("person_id", person_column),
            person_column,
            "inner",
        )
        changed_by_table[table_name] = materialize(
            matched.withColumns(
                {"old": col(person_column), person_column: col("merged_into")}
            )
        )
    return _build_identity_changes(changed_by_table)


def _plan_merge_rollback(
    spark: SparkSession, store_dir: str, data_dir: str, run_time: datetime
) -> ChangeSet:
    merge_changes = materialize(_get_active_changes(spark, store_dir, "merge"))
    row_key_parts = split("row_key", "/")

    def join_original_values(table_name: str) -> DataFrame:
        table_changes = merge_changes.filter(row_key_parts[0] == table_name).select(
            row_key_parts[1].cast("bigint").alias(PRIMARY_KEYS[table_name]), "original"
        )
        return sparse_join(
            read_published(spark, store_dir, table_name),
            materialize(table_changes),
            PRIMARY_KEYS[table_name],
        )

    persons = join_original_values("persons").withColumn(
        "old", struct(*_PERSON_DETAILS)
    )
    original_details = from_json("original", persons.schema["old"].dataType)
    changed_by_table = {
        "persons": persons.withColumns(
            {column: original_details[column] for column in _PERSON_DETAILS}
        )
    }
    for table_name, person_column in _PERSON_COLUMNS.items():
        restored_columns = {
            "old": col(person_column),
            person_column: col("original").cast("bigint"),
        }
        changed_by_table[table_name] = join_original_values(table_name).withColumns(
            restored_columns
        )
    return _build_identity_changes(changed_by_table)


REPAIRS = {
    "replay": _plan_replay,
    "void": _plan_void,
    "photo": _plan_photo_upsert,
    "backfill": _plan_backfill,
    "merge": _merge,
    "unfill": _plan_backfill_rollback,
    "unmerge": _plan_merge_rollback,
}
# The other repairs infer a location or an identity, or roll that back, so they are opt-in.
ROUTINE_REPAIRS = ("replay", "void", "photo")


def init_partitioned_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    rows_per_part: int,
    min_parts: int,
) -> None:
    """Copy the record system's tables to `store_dir`, range-partitioned by primary key, with empty audit tables."""
    tables = {
        table_name: assign_range_partitions(
            read_table(spark, data_dir, table_name),
            PRIMARY_KEYS[table_name],
            rows_per_part,
            min_parts,
        )
        for table_name in PRIMARY_KEYS
    }
    for table_name, schema in RECORD_SCHEMAS.items():
        tables[table_name] = empty_dataframe(
            spark, StructType.fromDDL(f"{schema}, {PARTITION_COLUMN} int")
        )
    replace_tables(
        {
            table_name: TableWrite(df, PARTITIONED_LAYOUT)
            for table_name, df in tables.items()
        },
        store_dir,
    )


def _next_partition_id(spark: SparkSession, store_dir: str, table_name: str) -> int:
    return max(list_stored_partitions(spark, store_dir, table_name), default=-1) + 1


def _write_changes(
    spark: SparkSession,
    store_dir: str,
    job: str,
    changes: ChangeSet,
    rows_per_part: int,
) -> None:
    partition_data, affected_partition_ids = {}, {}
    for table_name, df in changes.inserted.items():
        first_partition_id = _next_partition_id(spark, store_dir, table_name)
        partition_data[table_name] = materialize(
            assign_range_partitions(
                df,
                PRIMARY_KEYS[table_name],
                rows_per_part,
                first_part=first_partition_id,
            )
        )
        affected_partition_ids[table_name] = set(
            collect_partition_ids(partition_data[table_name])
        )
    for table_name, df in changes.updated.items():
        partition_data[table_name] = build_updated_partitions(
            read_published(spark, store_dir, table_name), df, PRIMARY_KEYS[table_name]
        )
        affected_partition_ids[table_name] = set(collect_partition_ids(df))

    report = []
    for table_name, affected_ids in affected_partition_ids.items():
        existing_ids = set(list_stored_partitions(spark, store_dir, table_name))
        counts = {
            "parts_rewritten": len(existing_ids & affected_ids),
            "parts_added": len(affected_ids - existing_ids),
            "parts_kept": len(existing_ids - affected_ids),
        }
        report.append({"table_name": table_name, **counts})
    job_columns = {
        "job": lit(job),
        PARTITION_COLUMN: lit(_next_partition_id(spark, store_dir, CHANGE_LOG)),
    }
    audit_tables = {
        CHANGE_LOG: changes.entries.withColumns(job_columns),
        PART_REPORT: literal_rows(spark, report).withColumns(job_columns),
    }
    overwrite_partitions(spark, store_dir, partition_data | audit_tables)
    log.info("Repair %s: %s", job, report)


def apply_repairs(
    spark: SparkSession,
    store_dir: str,
    data_dir: str,
    repairs: Sequence[str] = ROUTINE_REPAIRS,
    run_time: datetime = DEFAULT_RUN_TIME,
    rows_per_part: int = 20_000_000,
) -> DataFrame:
    """Apply repairs in order to the tables created by `init_partitioned_store`, and return the new change log entries.

    Documents, photos, staff and locations are read from `data_dir`. Any pending change left by an interrupted job is
    completed first. A repair with no changes skips the write.
    """
    if unknown_repairs := [job for job in repairs if job not in REPAIRS]:
        raise ValueError(f"The repairs are {list(REPAIRS)}, not {unknown_repairs}.")
    first_partition_id = _next_partition_id(spark, store_dir, CHANGE_LOG)
    apply_pending_change(spark, store_dir)
    for job in repairs:
        with stage_scope():
            changes = REPAIRS[job](spark, store_dir, data_dir, run_time)
            if changes.entries.isEmpty():
                log.info("Repair %s found nothing to change, and kept all parts", job)
            else:
                _write_changes(spark, store_dir, job, changes, rows_per_part)
    return (
        read_published(spark, store_dir, CHANGE_LOG)
        .filter(col(PARTITION_COLUMN) >= first_partition_id)
        .drop(PARTITION_COLUMN)
    )


def repair_tables_in_place(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    repairs: Sequence[str] = ROUTINE_REPAIRS,
    run_time: datetime = DEFAULT_RUN_TIME,
    rows_per_part: int = 20_000_000,
    min_parts: int = 8,
) -> DataFrame:
    """Replay missing forms, void duplicates and upsert photos in place, and return the new change log entries.

    The first run copies `encounters`, `obs` and `persons` to the output directory. Later runs update that copy.
    """
    store_dir = resolve_output_dir(spark, output_dir)
    if not find_published_table(spark, store_dir, CHANGE_LOG):
        init_partitioned_store(spark, data_dir, store_dir, rows_per_part, min_parts)
    return apply_repairs(spark, store_dir, data_dir, repairs, run_time, rows_per_part)


def consolidate_records_in_place(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_part: int = 20_000_000,
    min_parts: int = 8,
) -> DataFrame:
    """Backfill missing locations and merge duplicate registrations in place, and return the new change log entries.

    Uses the same stored tables and change log as `repair_tables_in_place`.
    """
    partition_options = {"rows_per_part": rows_per_part, "min_parts": min_parts}
    return repair_tables_in_place(
        spark, data_dir, output_dir, ["backfill", "merge"], **partition_options
    )


def undo_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back in-place merges and location backfills, and return the new change log entries.

    `data_dir` is the output directory of those repairs. Original values are restored from its change log, which also
    records the rollback. Other repairs are preserved, and a form replayed after a merge stays linked to the person it
    was added to.
    """
    return apply_repairs(spark, data_dir, data_dir, ["unmerge", "unfill"])
