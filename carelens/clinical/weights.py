"""Weight measurements in the medical record system."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from carelens.clinical.encounters import get_active_encounters, is_concept
from carelens.codes import Concept, EncounterType
from carelens.functions.text import flag
from carelens.operators.asof import asof_join_max
from carelens.sources.tables import read_tables

MAX_WEIGHT_KG = 50


def is_plausible_weight(weight: Column) -> Column:
    """Check whether a weight in kilograms is plausible for a child. This rejects values entered in grams."""
    return (weight > 0) & (weight <= MAX_WEIGHT_KG)


def get_plausible_weights(obs: DataFrame) -> DataFrame:
    """Return the weight obs with a plausible value, renaming `value_numeric` to `weight`."""
    weights = obs.filter(
        is_concept(Concept.WEIGHT) & is_plausible_weight(col("value_numeric"))
    )
    return weights.select(
        "obs_id",
        "encounter_id",
        "person_id",
        "obs_datetime",
        col("value_numeric").alias("weight"),
    )


def with_previous_weight(measurements: DataFrame, obs: DataFrame) -> DataFrame:
    """Add `previous_weight` and a `no_gain` flag to rows with a `patient_id`, `encounter_datetime` and `weight`.

    The previous weight is the last one entered among those with an earlier timestamp, so a backdated entry can take
    precedence over one that is closer in time. Weights from voided encounters are included in the history.
    """
    history = obs.filter(is_concept(Concept.WEIGHT)).select(
        col("person_id").alias("patient_id"),
        col("obs_datetime").alias("encounter_datetime"),
        struct("encounter_id", "obs_id", "value_numeric").alias("previous"),
    )
    previous = col("previous.value_numeric")
    return asof_join_max(
        measurements, history, "patient_id", "encounter_datetime", "previous"
    ).select(
        *measurements.columns,
        previous.alias("previous_weight"),
        flag(col("weight") <= previous).alias("no_gain")
    )


def get_weight_changes(encounters: DataFrame, obs: DataFrame) -> DataFrame:
    """Return the last-entered weight of each active growth encounter, with the child's previous weight."""
    weights = obs.filter(is_concept(Concept.WEIGHT)).groupBy("encounter_id")
    measurements = get_active_encounters(encounters, EncounterType.GROWTH).join(
        weights.agg(max_by("value_numeric", "obs_id").alias("weight")), "encounter_id"
    )
    return with_previous_weight(
        measurements.select(
            "encounter_id", "patient_id", "encounter_datetime", "weight"
        ),
        obs,
    )


def previous_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each weight measurement with the child's previous recorded weight, and flag lack of gain."""
    return get_weight_changes(*read_tables(spark, data_dir, "encounters", "obs"))
