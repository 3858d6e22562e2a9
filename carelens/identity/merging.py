"""Merging of duplicate child registrations into a single master record."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from carelens.clinical.people import relative_ids
from carelens.functions.lists import entries, is_active
from carelens.identity.duplicates import cluster_registrations
from carelens.operators.checks import RowCounter
from carelens.operators.joins import join_dimension
from carelens.operators.rows import union_all
from carelens.sources.catalog import StoredTable
from carelens.sources.sinks import replace_tables
from carelens.sources.storage import materialize, resolve_output_dir, stage_scope
from carelens.sources.tables import read_table

LOG_TABLE = "merged_persons"


class MergeIntegrityError(RuntimeError):
    """Raised when a merge changes a table's row count or leaves references to a merged duplicate."""


def _valid_identifiers() -> Column:
    return entries(
        "identifiers", lambda entry: is_active(entry) & entry["identifier"].isNotNull()
    )


def find_duplicate_registrations(persons: DataFrame) -> DataFrame:
    """Return `person_id` and `merged_into` for every registration of a child except the first."""
    duplicates = cluster_registrations(persons).filter(
        col("person_id") != col("master_id")
    )
    return duplicates.select("person_id", col("master_id").alias("merged_into"))


def remap_person_ids(df: DataFrame, id_col: str, merges: DataFrame) -> DataFrame:
    """Replace duplicate person ids in `id_col` with their master ids, using the `(person_id, merged_into)` mapping."""
    joined = join_dimension(df, merges.withColumnRenamed("person_id", id_col), id_col)
    return joined.withColumn(id_col, coalesce("merged_into", id_col)).drop(
        "merged_into"
    )


def merge_persons(persons: DataFrame, merges: DataFrame) -> DataFrame:
    """Void duplicate persons, copy their identifiers to the master records, and remap relatives to the master ids.

    Copied identifiers are prepended so that the master's own register id remains the latest entry.
    """
    affected_persons = union_all(
        [merges, merges.select(col("merged_into").alias("person_id")).distinct()]
    )
    new_identifiers = (
        join_dimension(persons, affected_persons, "person_id", "inner")
        .select(
            coalesce("merged_into", "person_id").alias("person_id"),
            "merged_into",
            explode(_valid_identifiers()),
        )
        .groupBy("person_id", col("col").alias("identifier"))
        .agg(bool_or(col("merged_into").isNull()).alias("is_held"))
        .filter(~col("is_held"))
        .groupBy("person_id")
        .agg(sort_array(collect_list("identifier")).alias("gained"))
    )
    relationships = persons.select(
        "person_id", explode(array_distinct(relative_ids())).alias("person_a")
    )
    relative_id_maps = (
        join_dimension(
            relationships,
            merges.withColumnRenamed("person_id", "person_a"),
            "person_a",
            "inner",
        )
        .groupBy("person_id")
        .agg(
            map_from_entries(collect_list(struct("person_a", "merged_into"))).alias(
                "renamed"
            )
        )
    )

    def remap_relative(relative: Column) -> Column:
        return relative.withField(
            "person_a",
            coalesce(col("renamed")[relative["person_a"]], relative["person_a"]),
        )

    updates = merges.join(new_identifiers, "person_id", "full").join(
        relative_id_maps, "person_id", "full"
    )
    updated_columns = {
        "voided": when(col("merged_into").isNotNull(), 1).otherwise(col("voided")),
        "identifiers": coalesce(concat("gained", "identifiers"), "identifiers"),
        "relatives": transform("relatives", remap_relative),
    }
    return (
        persons.join(updates, "person_id", "left")
        .withColumns(updated_columns)
        .select(persons.columns)
    )


def _validate_merge(
    source: Mapping[str, DataFrame],
    read: Mapping[str, RowCounter],
    written: Mapping[str, StoredTable],
) -> None:
    """Check that row counts are unchanged and no references to merged duplicates remain.

    Input and output counts are both collected during the writes. Task retries can double-count input rows, so a
    mismatch triggers a recount of the source.
    """
    for name, counter in read.items():
        row_count = written[name].latest.row_count
        if row_count != counter.row_count and row_count != source[name].count():
            raise MergeIntegrityError(f"Merging changed the number of rows in {name}")
    merged = {name: table.read() for name, table in written.items()}
    references = [
        merged["encounters"].select(col("patient_id").alias("person_id")),
        merged["obs"].select("person_id"),
        merged["persons"].select(explode(relative_ids()).alias("person_id")),
    ]
    if stale_reference := join_dimension(
        union_all(references), merged[LOG_TABLE], "person_id", "left_semi"
    ).first():
        raise MergeIntegrityError(
            f"Person {stale_reference.person_id} was merged, but is still referred to"
        )


@stage_scope()
def merge_duplicate_children(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each child's registrations into the first, and return every person's identifiers and record counts.

    The merged `persons`, `encounters` and `obs` and the `merged_persons` log are published together after validation.
    """
    source = {
        name: read_table(spark, data_dir, name)
        for name in ("persons", "encounters", "obs")
    }
    merges = materialize(find_duplicate_registrations(source["persons"]))
    counters = {name: RowCounter(table) for name, table in source.items()}
    tables = {
        "persons": merge_persons(counters["persons"].rows, merges),
        "encounters": remap_person_ids(
            counters["encounters"].rows, "patient_id", merges
        ),
        "obs": remap_person_ids(counters["obs"].rows, "person_id", merges),
        LOG_TABLE: merges,
    }
    published = replace_tables(
        tables,
        resolve_output_dir(spark, output_dir),
        partial(_validate_merge, source, counters),
    )

    encounter_counts = (
        published["encounters"]
        .groupBy("patient_id")
        .count()
        .toDF("person_id", "encounters")
    )
    obs_counts = published["obs"].groupBy("person_id").count().toDF("person_id", "obs")
    persons = published["persons"].join(published[LOG_TABLE], "person_id", "left")
    return (
        persons.join(encounter_counts, "person_id", "left")
        .join(obs_counts, "person_id", "left")
        .select(
            "person_id",
            "merged_into",
            "voided",
            sort_array(array_distinct(_valid_identifiers()["identifier"])).alias(
                "identifiers"
            ),
            zeroifnull("encounters").alias("encounter_count"),
            zeroifnull("obs").alias("obs_count"),
        )
    )
