"""Build the dimension tables from the medical record system's flat source tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from carelens.dimensions.concepts import decode_concept
from carelens.dimensions.staff import worker_name
from carelens.functions.lists import entries, is_active
from carelens.operators.rows import latest_per_key, union_all
from carelens.sources.schemas import FLAT_SCHEMAS, SCHEMAS
from carelens.sources.sinks import replace_tables
from carelens.sources.storage import resolve_output_dir
from carelens.sources.tables import read_validated


def assemble_dimensions(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build `locations`, `staff` and `concept_names` with the schemas that the jobs expect.

    Fields missing from the source tables are null. If a person has several usernames or provider records, the maximum
    username and the record with the highest `provider_id` are used.
    """

    def collect_by_key(
        df: DataFrame, key_col: str, output_col: str, element: Column | str
    ) -> DataFrame:
        return (
            df.dropna(subset=[key_col])
            .groupBy(key_col)
            .agg(sort_array(collect_list(element)).alias(output_col))
        )

    tags = collect_by_key(
        sources["location_tag_map"], "location_id", "tag_ids", "location_tag_id"
    )
    member_locations = collect_by_key(
        sources["member_location"], "team_member_id", "location_ids", "location_id"
    )
    members = sources["team_member"].join(member_locations, "team_member_id", "left")
    membership = struct(
        "team_member_id", "uuid", "identifier", "voided", "location_ids"
    )
    person_name = struct("person_name_id", "given_name", "middle_name", "family_name")

    usernames = (
        sources["users"].groupBy("person_id").agg(F.max("username").alias("username"))
    )
    providers = latest_per_key(
        sources["provider"].withColumnRenamed("name", "provider_name"),
        ["person_id"],
        ["provider_id"],
    )
    staff = (
        usernames.join(providers, "person_id", "full")
        .join(
            collect_by_key(members, "person_id", "memberships", membership),
            "person_id",
            "full",
        )
        .join(
            collect_by_key(sources["person_name"], "person_id", "names", person_name),
            "person_id",
            "left",
        )
        .dropna(subset=["person_id"])
    )
    tables = {
        "locations": sources["location"].join(tags, "location_id", "left"),
        "staff": staff,
        "concept_names": sources["concept_name"],
    }
    return {
        name: table.to(StructType.fromDDL(SCHEMAS[name]))
        for name, table in tables.items()
    }


def list_entities(
    locations: DataFrame, staff: DataFrame, concept_names: DataFrame
) -> DataFrame:
    """List every location, user and concept with the name, linked id and id array that reports will use."""

    def select_entity(
        df: DataFrame, entity_type: str, key_col: str, **columns: Column
    ) -> DataFrame:
        aliased_cols = [value.alias(name) for name, value in columns.items()]
        return df.select(
            lit(entity_type).alias("entity"), col(key_col).alias("id"), *aliased_cols
        )

    location_ids = flatten(
        array_compact(entries("memberships", is_active)["location_ids"])
    )
    user_cols = {
        "name": worker_name(),
        "username": col("username"),
        "link_id": col("provider_id"),
        "ids": location_ids,
    }
    concepts = decode_concept(
        concept_names.select("concept_id").dropna().distinct(),
        concept_names,
        "concept_id",
        "name",
    )
    entity_dfs = [
        select_entity(
            staff.dropna(subset=["username"]), "user", "person_id", **user_cols
        ),
        select_entity(
            locations,
            "location",
            "location_id",
            name=col("name"),
            link_id=col("parent_location"),
            ids=col("tag_ids"),
        ),
        select_entity(concepts, "concept", "concept_id", name=col("name")),
    ]
    return union_all(entity_dfs).withColumn(
        "ids", sort_array(array_distinct(entries("ids")))
    )


def import_flat_source_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the eight flat location, staff and concept source tables, and write the dimensions built from them.

    `data_dir` is a directory of extracts or a `jdbc:` URL. A source with a missing or mistyped column fails schema
    validation before any table is overwritten. For reports to use these dimensions, list the output directory before
    their input directory.
    """
    sources = {
        name: read_validated(spark, data_dir, name, jdbc_options)
        for name in FLAT_SCHEMAS
    }
    return list_entities(
        **replace_tables(
            assemble_dimensions(sources), resolve_output_dir(spark, output_dir)
        )
    )
