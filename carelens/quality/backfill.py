"""Backfill missing encounter locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from carelens.clinical.encounters import get_latest_locations
from carelens.clinical.people import home_facility_name
from carelens.dimensions.places import build_location_lookup
from carelens.operators.joins import join_dimension, skew_join
from carelens.sources.sinks import replace_table
from carelens.sources.storage import resolve_output_dir
from carelens.sources.tables import read_tables

# Fallback sources for a missing location, most reliable first.
FALLBACKS = ("provider", "patient", "address")


def backfill_locations(
    encounters: DataFrame, persons: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return all encounters with missing locations backfilled and a `filled_from` column naming the source.

    The sources are the provider's latest encounter location, then the patient's, then the facility in the patient's
    address. Backfilled locations are never used as a source, and encounters that have a location are not shuffled.
    """
    home_facilities = persons.select(
        col("person_id").alias("patient_id"), home_facility_name().alias("home")
    )
    location_lookup = build_location_lookup(
        locations, by="name", key="home", address="location_id"
    )
    home_facilities = join_dimension(home_facilities, location_lookup, "home", "inner")
    patient_fallbacks = get_latest_locations(encounters, "patient_id", "patient").join(
        home_facilities.drop("home"), "patient_id", "full"
    )

    missing = encounters.filter(col("location_id").isNull())
    missing = skew_join(
        missing,
        get_latest_locations(encounters, "provider_id", "provider"),
        "provider_id",
    )
    filled = skew_join(missing, patient_fallbacks, "patient_id").withColumns(
        {
            "location_id": coalesce(*FALLBACKS),
            "filled_from": coalesce(
                *[when(col(source).isNotNull(), source) for source in FALLBACKS]
            ),
        }
    )
    with_location = encounters.filter(col("location_id").isNotNull()).withColumn(
        "filled_from", lit("own")
    )
    return with_location.unionByName(filled.drop(*FALLBACKS))


def backfill_encounter_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the encounters with missing locations backfilled, and return each location with its source."""
    filled = backfill_locations(
        *read_tables(spark, data_dir, "encounters", "persons", "locations")
    )
    stored = replace_table(filled, resolve_output_dir(spark, output_dir), "encounters")
    return stored.select("encounter_id", "location_id", "filled_from")
