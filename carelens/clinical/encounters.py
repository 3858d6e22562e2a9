"""Filters and aggregations for encounters and their observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, to_date

from carelens.codes import DEMO_PROVIDER_ID
from carelens.operators.rows import latest_where


def get_active_encounters(encounters: DataFrame, *encounter_types: int) -> DataFrame:
    """Return non-voided encounters with a calendar `day` column, optionally filtered by encounter type."""
    active = encounters.filter(col("voided") == 0).withColumn(
        "day", to_date("encounter_datetime")
    )
    return (
        active.filter(col("encounter_type").isin(*encounter_types))
        if encounter_types
        else active
    )


def exclude_demo_provider(df: DataFrame) -> DataFrame:
    """Filter out rows from the demo (training) account. Rows with a null provider are kept."""
    return df.filter(~col("provider_id").eqNullSafe(DEMO_PROVIDER_ID))


def is_concept(*concept_ids: int) -> Column:
    return col("concept_id").isin(*concept_ids)


def latest_obs(concept_id: int, value: Column | str) -> Column:
    """Return an aggregate expression for the value of the concept's last-entered obs, even if that value is null."""
    return latest_where(is_concept(concept_id), value, "obs_id")


def get_latest_locations(
    encounters: DataFrame, key_col: str, output_col: str
) -> DataFrame:
    """Return the last-entered non-null encounter location per provider or patient, including voided encounters."""
    with_location = encounters.filter(
        col(key_col).isNotNull() & col("location_id").isNotNull()
    )
    return with_location.groupBy(key_col).agg(
        max_by("location_id", "encounter_id").alias(output_col)
    )
