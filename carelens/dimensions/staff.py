"""Health worker lookups: by username for tablet records, and by provider id for the medical record system."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    flatten,
    inline,
    lit,
    lower,
    max_by,
    size,
    transform,
    when,
)

from carelens.functions.lists import entries, is_active, last_entry
from carelens.functions.text import full_name
from carelens.operators.joins import join_dimension
from carelens.operators.rows import latest_per_key
from carelens.sources.tables import read_tables

# The full name produced when all name parts are missing.
BLANK_NAME = " "


def worker_name() -> Column:
    """Return the provider name, falling back to the latest personal name, or null if neither exists."""
    name = last_entry("names")
    return coalesce(
        "provider_name",
        when(name.isNotNull(), full_name(name["given_name"], name["family_name"])),
    )


def get_workers_by_username(staff: DataFrame) -> DataFrame:
    """Return one worker per lowercased username, keeping the highest `person_id`.

    `team_location_ids` lists the locations of the active memberships, with a null for each membership that has none.
    """
    locations_per_team = transform(
        entries("memberships", is_active),
        lambda team: when(
            size(entries(team["location_ids"])) > 0, entries(team["location_ids"])
        ).otherwise(array(lit(None))),
    )
    workers = staff.dropna(subset=["username"]).select(
        lower("username").alias("login"),
        col("person_id").alias("worker_id"),
        worker_name().alias("worker_name"),
        flatten(locations_per_team).alias("team_location_ids"),
    )
    return latest_per_key(workers, ["login"], ["worker_id"])


def get_provider_names(staff: DataFrame) -> DataFrame:
    """Return one `(provider_id, provider_name)` row per provider id, keeping the highest `person_id`."""
    providers = staff.dropna(subset=["provider_id"])
    return providers.groupBy("provider_id").agg(
        max_by("provider_name", "person_id").alias("provider_name")
    )


def worker_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export health workers with their team, role and team location, one row per membership and name."""
    staff, locations = read_tables(spark, data_dir, "staff", "locations")
    members = (
        staff.select("birthdate", "gender", "names", inline(entries("memberships")))
        .dropna(subset=["team_role"])
        .select("*", inline(entries("names")))
    )
    team_locations = locations.select(
        col("location_id").alias("team_location_id"),
        col("name").alias("assigned_location"),
        col("uuid").alias("location_id"),
    )
    return join_dimension(members, team_locations, "team_location_id", "inner").select(
        col("uuid").alias("chw_id"),
        col("identifier").alias("chw_username"),
        "given_name",
        "middle_name",
        "family_name",
        "birthdate",
        "gender",
        col("team_name").alias("team"),
        col("team_uuid").alias("team_id"),
        "team_role",
        "assigned_location",
        "location_id",
    )
