"""Referential integrity checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    count_if,
    explode,
    inline,
    lit,
    lower,
    struct,
    when,
)

from carelens.clinical.people import relative_ids
from carelens.documents.parsing import read_documents
from carelens.operators.joins import mark_matches
from carelens.operators.rows import literal_rows, union_all
from carelens.sources.tables import read_tables

LINKS = (
    "event_client",
    "event_location",
    "event_user",
    "client_mother",
    "encounter_patient",
    "encounter_location",
    "encounter_provider",
    "obs_encounter",
    "obs_group",
    "person_relative",
)

LinkColumns = Mapping[str, Column]


def count_dangling_references(
    documents: DataFrame,
    encounters: DataFrame,
    obs: DataFrame,
    persons: DataFrame,
    locations: DataFrame,
    staff: DataFrame,
) -> DataFrame:
    """Count the non-null references (`refs`), `dangling` references and distinct dangling values for each link.

    Instead of ten joins, each table is read once and emits its foreign keys and referenced keys. A single aggregation
    by link and value then matches them, so a hot key costs only one row per task.
    """
    col = F.col
    is_event = col("type") == "Event"
    is_client = col("type") == "Client"
    # Usernames match case-insensitively but are counted as written, so emit each matched spelling as a referenced key.
    logins = staff.select(lower("username").alias("login"))
    documents = mark_matches(
        documents.withColumn("login", lower("provider_id")),
        logins,
        ["login"],
        "is_known_user",
    )
    client_id = when(is_client, col("base_entity_id"))
    key_dfs = [
        _ends(
            documents,
            points={
                "event_client": when(is_event, col("base_entity_id")),
                "event_location": when(is_event, col("location_id")),
                "event_user": when(is_event, col("provider_id")),
                "client_mother": when(is_client, col("mother")),
            },
            offers={
                "event_client": client_id,
                "client_mother": client_id,
                "event_user": when(col("is_known_user"), col("provider_id")),
            },
        ),
        _ends(
            encounters,
            points={
                "encounter_patient": col("patient_id"),
                "encounter_location": col("location_id"),
                "encounter_provider": col("provider_id"),
            },
            offers={"obs_encounter": col("encounter_id")},
        ),
        _ends(
            obs,
            points={
                "obs_encounter": col("encounter_id"),
                "obs_group": col("obs_group_id"),
            },
            offers={"obs_group": col("obs_id")},
        ),
        _ends(
            persons.select(explode(relative_ids()).alias("relative")),
            {"person_relative": col("relative")},
            {},
        ),
        _ends(
            persons,
            {},
            offers={
                "encounter_patient": col("person_id"),
                "person_relative": col("person_id"),
            },
        ),
        _ends(
            locations,
            {},
            offers={
                "event_location": col("uuid"),
                "encounter_location": col("location_id"),
            },
        ),
        _ends(staff, {}, offers={"encounter_provider": col("provider_id")}),
        literal_rows(
            obs.sparkSession, [{"link": link, "is_offer": True} for link in LINKS]
        ),
    ]
    reference_counts = (
        union_all(key_dfs)
        .groupBy("link", "value")
        .agg(
            count_if(~col("is_offer")).alias("refs"),
            (~bool_or("is_offer")).alias("dangles"),
        )
    )
    return reference_counts.groupBy("link").agg(
        F.sum("refs").alias("refs"),
        F.sum(when(col("dangles"), col("refs")).otherwise(0)).alias("dangling"),
        count_if("dangles").alias("dangling_values"),
    )


def _ends(df: DataFrame, points: LinkColumns, offers: LinkColumns) -> DataFrame:
    key_structs = [
        struct(
            lit(link).alias("link"),
            column.cast("string").alias("value"),
            lit(is_referenced_key).alias("is_offer"),
        )
        for is_referenced_key, link_columns in ((False, points), (True, offers))
        for link, column in link_columns.items()
    ]
    return df.select(inline(array(*key_structs))).filter(F.col("value").isNotNull())


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dangling references in the document store and the record system."""
    tables = read_tables(
        spark, data_dir, "encounters", "obs", "persons", "locations", "staff"
    )
    return count_dangling_references(
        read_documents(spark, data_dir, with_answers=False), *tables
    )
