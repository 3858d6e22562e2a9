"""Detect and void growth encounters that were submitted more than once."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from carelens.codes import DEFAULT_RUN_TIME, SYSTEM_USER_ID, EncounterType
from carelens.documents.views import event_view
from carelens.functions.dates import time_literal
from carelens.operators.joins import mark_matches, skew_join, sparse_join
from carelens.operators.rows import update_where
from carelens.sources.sinks import replace_table
from carelens.sources.storage import materialize, resolve_output_dir, stage_scope
from carelens.sources.tables import read_tables

log = logging.getLogger(__name__)

VOID_REASON = "Duplicate Encounter"

_VISIT_KEYS = ["patient_id", "location_id", "encounter_datetime"]
_GROUP_KEYS = [*_VISIT_KEYS, "concept_id"]

# IDs that differ only in this many low bits share a range bucket, and are sorted and concatenated together.
_ID_RANGE_BITS = 16
# Maximum number of salt buckets that a group is split into for joins.
_NUM_SALTS = 1024


def find_group_members(
    encounters: DataFrame, obs: DataFrame, min_group_size: int = 2
) -> DataFrame:
    """Return one row per growth encounter and concept in a duplicate group of at least `min_group_size` encounters.

    A group shares a patient, location, time and concept. Voided encounters and null locations are included.
    """

    def filter_by_group_size(df: DataFrame, keys: list[str]) -> DataFrame:
        salted_groups = (
            df.groupBy(*keys, "salt")
            .count()
            .withColumn("count", F.sum("count").over(Window.partitionBy(*keys)))
        )
        return _filter_to_groups(
            df, salted_groups.filter(col("count") >= min_group_size), keys
        )

    growth_encounters = encounters.filter(
        col("encounter_type") == EncounterType.GROWTH
    ).select("encounter_id", "uuid", *_VISIT_KEYS)
    # Few encounters share a visit, so filtering the encounters first prunes nearly all obs rows.
    candidates = filter_by_group_size(
        growth_encounters.withColumn("salt", pmod(F.hash("encounter_id"), _NUM_SALTS)),
        _VISIT_KEYS,
    )
    encounter_concepts = sparse_join(
        obs.select("encounter_id", "concept_id"),
        materialize(candidates),
        "encounter_id",
    )
    return filter_by_group_size(materialize(encounter_concepts.distinct()), _GROUP_KEYS)


def _filter_to_groups(
    df: DataFrame, salted_groups: DataFrame, keys: list[str]
) -> DataFrame:
    """Keep the rows in the given groups, using a salted join key so that large groups do not cause skew."""
    return skew_join(
        df,
        salted_groups.select(*keys, "salt"),
        [*keys, "salt"],
        "left_semi",
        null_safe=True,
    )


def _deduplicate_groups(members: DataFrame) -> DataFrame:
    """Keep one concept per distinct set of encounters. Sets are compared by size and a 128-bit digest."""
    digests = {
        f"digest_{seed}": xxhash64(lit(seed), "encounter_id") for seed in range(2)
    }
    salted_groups = members.groupBy(*_GROUP_KEYS, "salt").agg(
        count("*").alias("size"),
        *[bit_xor(digest).alias(name) for name, digest in digests.items()],
    )
    group_window = Window.partitionBy(*_GROUP_KEYS)
    salted_groups = salted_groups.withColumns(
        {
            "size": F.sum("size").over(group_window),
            **{name: bit_xor(name).over(group_window) for name in digests},
        }
    )
    concept_rank = dense_rank().over(
        Window.partitionBy(*_VISIT_KEYS, "size", *digests).orderBy("concept_id")
    )
    return _filter_to_groups(
        members,
        salted_groups.withColumn("place", concept_rank).filter(col("place") == 1),
        _GROUP_KEYS,
    )


def list_duplicate_groups(encounters: DataFrame, obs: DataFrame) -> DataFrame:
    """Return each distinct group of encounters that record the same concept for one patient, location and time."""
    sorted_ids = array_sort(collect_list("encounter_id")).cast("array<string>")
    id_buckets = (
        _deduplicate_groups(find_group_members(encounters, obs))
        .groupBy(
            *_GROUP_KEYS, shiftright("encounter_id", _ID_RANGE_BITS).alias("stretch")
        )
        .agg(array_join(sorted_ids, ",").alias("ids"), count("*").alias("size"))
    )
    groups = id_buckets.groupBy(*_GROUP_KEYS).agg(
        array_join(
            array_sort(collect_list(struct("stretch", "ids")))["ids"], ","
        ).alias("encounter_ids"),
        F.sum("size").alias("encounter_count"),
    )
    return groups.select("encounter_ids", *_VISIT_KEYS, "encounter_count")


def find_unmatched_duplicates(
    encounters: DataFrame,
    obs: DataFrame,
    known_uuids: DataFrame,
    min_group_size: int = 2,
) -> DataFrame:
    """Return the `encounter_id` of each duplicate whose `uuid` is not in `known_uuids`. IDs may repeat."""
    members = find_group_members(encounters, obs, min_group_size)
    distinct_uuids = known_uuids.select("uuid").dropna().distinct()
    return skew_join(members, distinct_uuids, "uuid", "left_anti").select(
        "encounter_id"
    )


def build_void_columns(run_time: datetime) -> dict[str, Column]:
    """Return the column values that mark an encounter as a voided duplicate."""
    return {
        "voided": lit(1),
        "voided_by": lit(SYSTEM_USER_ID),
        "date_voided": time_literal(run_time),
        "void_reason": lit(VOID_REASON),
    }


def void_duplicates(
    encounters: DataFrame,
    obs: DataFrame,
    known_uuids: DataFrame,
    run_time: datetime,
    min_group_size: int = 2,
) -> DataFrame:
    """Return all encounters, voiding those found by `find_unmatched_duplicates`.

    A duplicate is voided even if that leaves its group without an active encounter, because only a matching source
    event confirms that an encounter is valid.
    """
    unmatched = find_unmatched_duplicates(encounters, obs, known_uuids, min_group_size)
    marked = mark_matches(encounters, unmatched, ["encounter_id"], "is_duplicate")
    return update_where(marked, col("is_duplicate"), build_void_columns(run_time)).drop(
        "is_duplicate"
    )


def duplicate_encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the groups of duplicate growth encounters for review before voiding."""
    return list_duplicate_groups(*read_tables(spark, data_dir, "encounters", "obs"))


@stage_scope()
def void_duplicate_encounters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    min_group_size: int = 2,
) -> DataFrame:
    """Write a copy of the encounters, voiding duplicate growth encounters that have no matching source event."""
    output_dir = resolve_output_dir(spark, output_dir)
    encounters, obs = read_tables(spark, data_dir, "encounters", "obs")
    updated = void_duplicates(
        encounters, obs, event_view(spark, data_dir), run_time, min_group_size
    )
    stored = replace_table(updated, output_dir, "encounters")

    is_voided_in_run = (col("void_reason") == VOID_REASON) & (
        col("date_voided") == time_literal(run_time)
    )
    summary = stored.agg(
        count("*").alias("encounters"), count_if(is_voided_in_run).alias("voided")
    )
    counts = replace_table(summary, output_dir, "void_summary").first()
    log.info("Voided %d of %d encounters", counts.voided, counts.encounters)
    return stored
