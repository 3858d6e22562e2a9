"""Traversal of family relationships to any depth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, when

from carelens.clinical.people import is_registered_child, relative_ids
from carelens.documents.views import client_view, get_latest_clients
from carelens.operators.graph import chain_roots, connected_components
from carelens.operators.joins import skew_join
from carelens.sources.storage import materialize
from carelens.sources.tables import read_table


def trace_lineage(clients: DataFrame) -> DataFrame:
    """Return each person's earliest known maternal ancestor, the distance in generations and the lineage status."""
    edges = materialize(get_latest_clients(clients, "mother").toDF("node", "parent"))
    status = (
        when(col("root").isNull(), "cycle")
        .when(col("is_broken"), "mother_missing")
        .otherwise("complete")
    )
    return chain_roots(edges).select(
        col("node").alias("base_entity_id"),
        col("root").alias("root_id"),
        col("depth").cast("int").alias("generation"),
        status.alias("status"),
    )


def group_families(persons: DataFrame) -> DataFrame:
    """Return each person with the id (lowest person id), size and child count of their extended family.

    Relatives missing from `persons` create no links, even if several people reference them.
    """
    relationships = persons.select(
        col("person_id").alias("a"), explode(relative_ids()).alias("b")
    )
    edges = skew_join(
        relationships, persons.select(col("person_id").alias("b")), "b", "left_semi"
    )
    nodes = persons.select("person_id", is_registered_child().alias("is_child"))
    members = materialize(connected_components(nodes, edges, "person_id"))
    families = members.groupBy("component").agg(
        F.min("person_id").alias("family_id"),
        count("*").alias("family_size"),
        count_if("is_child").alias("family_children"),
    )
    return skew_join(members, families, "component", "inner").drop(
        "component", "is_child"
    )


def maternal_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each client to their earliest known maternal ancestor, and flag broken links and cycles."""
    return trace_lineage(client_view(spark, data_dir))


def family_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group people into extended families using the connected components of the relationship graph."""
    return group_families(read_table(spark, data_dir, "persons"))
