"""Detection of duplicate child registrations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
)

from carelens.clinical.people import (
    get_active_children,
    card_numbers,
    register_ids,
    relative_ids,
)
from carelens.documents.views import client_view, get_latest_clients
from carelens.functions.dates import wall_date
from carelens.functions.lists import is_active, last_entry
from carelens.functions.text import normalise_text
from carelens.operators.graph import connected_components, edges_by_shared_key
from carelens.operators.joins import skew_join
from carelens.operators.similarity import similar_pairs
from carelens.sources.storage import materialize
from carelens.sources.tables import read_table

MAX_NAME_EDIT_DISTANCE = 2

# Values that users enter when the real identifier is unavailable.
PLACEHOLDER_VALUES = ("", "0", "none")


def find_duplicate_candidates(persons: DataFrame) -> DataFrame:
    """Return all pairs of children with the same birthdate and family name, and given names within edit distance 2."""
    name = last_entry("names", is_active)
    children = (
        get_active_children(persons)
        .select(
            "person_id",
            "birthdate",
            normalise_text(name["family_name"]).alias("family_name"),
            normalise_text(name["given_name"]).alias("given_name"),
            relative_ids().alias("relatives"),
        )
        .filter(
            col("birthdate").isNotNull()
            & (col("family_name") != "")
            & (col("given_name") != "")
        )
    )
    pairs = similar_pairs(
        children,
        "person_id",
        ["birthdate", "family_name"],
        "given_name",
        MAX_NAME_EDIT_DISTANCE,
    )
    return pairs.select(
        least("a.person_id", "b.person_id").alias("person_a"),
        greatest("a.person_id", "b.person_id").alias("person_b"),
        col("distance").alias("name_distance"),
        arrays_overlap("a.relatives", "b.relatives").alias("shared_relative"),
    )


def cluster_registrations(persons: DataFrame) -> DataFrame:
    """Return each active child with the master id (lowest person id) and size of their duplicate cluster.

    Two registrations are linked if they have the same birthdate and share a register id or card number.
    """

    def tag_identifiers(id_type: str, values: Column) -> Column:
        return transform(
            values,
            lambda value: struct(
                lit(id_type).alias("sort"), normalise_text(value).alias("value")
            ),
        )

    children = get_active_children(persons)
    identifiers = concat(
        tag_identifiers("register", register_ids()["identifier"]),
        tag_identifiers("card", card_numbers()["value"]),
    )
    match_keys = children.select("person_id", "birthdate", inline(identifiers)).filter(
        col("birthdate").isNotNull() & ~col("value").isin(*PLACEHOLDER_VALUES)
    )
    edges = edges_by_shared_key(match_keys, "person_id", ["birthdate", "sort", "value"])
    members = materialize(
        connected_components(children.select("person_id"), edges, "person_id")
    )
    clusters = members.groupBy("component").agg(
        F.min("person_id").alias("master_id"), count("*").alias("cluster_size")
    )
    return skew_join(members, clusters, "component", "inner").drop("component")


def find_shared_register_ids(clients: DataFrame) -> DataFrame:
    """Return the register ids shared by multiple clients, with a `verdict` on whether they are the same child.

    If all the clients have the same parseable birth date, the child was probably `registered_twice`. Different dates
    indicate a `reused_id`.
    """
    birth_date = wall_date("birth_date")
    verdict = (
        when(F.min(birth_date) < F.max(birth_date), "reused_id")
        .when(count(birth_date) == count("*"), "registered_twice")
        .otherwise("unclear")
    )
    return (
        get_latest_clients(clients, "zeir_id", "birth_date")
        .filter(col("zeir_id").isNotNull())
        .groupBy("zeir_id")
        .agg(
            count("*").alias("holders"),
            F.min(birth_date).alias("earliest_birth"),
            F.max(birth_date).alias("latest_birth"),
            verdict.alias("verdict"),
        )
        .filter(col("holders") > 1)
    )


def shared_register_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find register ids shared by multiple people, who appear as a single child in the birth register."""
    return find_shared_register_ids(client_view(spark, data_dir))


def duplicate_child_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of records that probably describe the same child, using fuzzy name matching."""
    return find_duplicate_candidates(read_table(spark, data_dir, "persons"))


def duplicate_child_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate registrations into one identity per child by matching transitively on shared identifiers."""
    return cluster_registrations(read_table(spark, data_dir, "persons"))
