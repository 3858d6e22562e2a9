"""Vaccinations in the medical record system.

A vaccination is an obs group: the parent obs identifies the vaccine, and its members hold the date given and the dose
number.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carelens.clinical.encounters import get_active_encounters, is_concept, latest_obs
from carelens.codes import Concept, EncounterType
from carelens.functions.doses import dose_of_number, vaccine_of_concept
from carelens.operators.joins import skew_join
from carelens.schedule import VACCINES
from carelens.sources.tables import read_tables


def filter_vaccine_obs(obs: DataFrame, *vaccines: str) -> DataFrame:
    """Return the obs for the given vaccines, or for all vaccines if none are specified."""
    concept_ids = [
        vaccine.concept_id
        for vaccine in VACCINES
        if not vaccines or vaccine.name in vaccines
    ]
    return obs.filter(is_concept(*concept_ids)).select(
        "obs_id",
        "encounter_id",
        "person_id",
        vaccine_of_concept(col("concept_id")).alias("vaccine"),
    )


def get_recorded_doses(obs: DataFrame, *vaccines: str) -> DataFrame:
    """Return `(encounter_id, vaccine, number, dose)` for each dose-number member that maps to a scheduled dose."""
    dose_numbers = obs.filter(
        is_concept(Concept.DOSE_NUMBER) & col("obs_group_id").isNotNull()
    ).select(col("obs_group_id").alias("obs_id"), col("value_numeric").alias("number"))
    return (
        skew_join(dose_numbers, filter_vaccine_obs(obs, *vaccines), "obs_id", "inner")
        .select(
            "encounter_id",
            "vaccine",
            "number",
            dose_of_number(col("vaccine"), col("number")).alias("dose"),
        )
        .filter(col("dose").isNotNull())
    )


def given_doses(obs: DataFrame, encounters: DataFrame, *vaccines: str) -> DataFrame:
    """Return the doses recorded at active vaccination encounters, with the patient, time, location and provider.

    Repeated submissions are not deduplicated.
    """
    vaccination_encounters = get_active_encounters(
        encounters, EncounterType.VACCINATION
    ).select(
        "encounter_id",
        "patient_id",
        "encounter_datetime",
        "day",
        "location_id",
        "provider_id",
    )
    return skew_join(
        get_recorded_doses(obs, *vaccines),
        vaccination_encounters,
        "encounter_id",
        "inner",
    )


def get_vaccinations(obs: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return one row per vaccine obs in an active vaccination encounter, with its `date_given` and `dose_number`.

    If a group has several members for a concept, the last one entered is used. Members recorded against a different
    person are ignored.
    """
    group_members = (
        obs.filter(
            is_concept(Concept.DATE_GIVEN, Concept.DOSE_NUMBER)
            & col("obs_group_id").isNotNull()
        )
        .groupBy(col("obs_group_id").alias("obs_id"), "person_id")
        .agg(
            latest_obs(Concept.DATE_GIVEN, "value_datetime").alias("date_given"),
            latest_obs(Concept.DOSE_NUMBER, "value_numeric").alias("dose_number"),
        )
    )
    vaccination_encounters = get_active_encounters(
        encounters, EncounterType.VACCINATION
    ).select("encounter_id", "encounter_datetime")
    return (
        filter_vaccine_obs(obs)
        .join(vaccination_encounters, "encounter_id")
        .join(group_members, ["obs_id", "person_id"], "left")
    )


def vaccine_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten obs groups into one row per vaccination, with its date and dose."""
    return get_vaccinations(*read_tables(spark, data_dir, "obs", "encounters")).select(
        "obs_id",
        "encounter_id",
        "person_id",
        "vaccine",
        "date_given",
        "dose_number",
        dose_of_number(col("vaccine"), col("dose_number")).alias("dose"),
    )
