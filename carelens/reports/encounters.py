"""The encounter report: one wide row per service encounter, plus a deduplicated version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    max_by,
    when,
)

from carelens.clinical.doses import get_recorded_doses
from carelens.clinical.encounters import (
    get_active_encounters,
    is_concept,
    get_latest_locations,
    latest_obs,
    exclude_demo_provider,
)
from carelens.clinical.people import register_id
from carelens.codes import Concept, EncounterType
from carelens.dimensions.concepts import decode_concept
from carelens.dimensions.places import TAGGED_ONLY, resolve_areas
from carelens.dimensions.staff import get_provider_names
from carelens.functions.doses import dose_set, has_dose
from carelens.functions.text import flag, recode
from carelens.operators.joins import join_dimension, mark_matches, skew_join
from carelens.schedule import DOSES_BY_VISIT
from carelens.sources.sinks import replace_keyed_table, replace_table
from carelens.sources.storage import resolve_output_dir
from carelens.sources.tables import read_tables

TABLE = "facility_encounter_report"
UNIQUE_TABLE = "facility_encounter_report_unique"
INPUTS = ("encounters", "obs", "persons", "locations", "staff", "concept_names")

# A mother's identifier is her child's register id plus this suffix.
MOTHER_SUFFIX = "_mother"
HIV_EXPOSURE = {"positive": "YES", "negative": "NO"}
SERVICE_CONCEPTS = {"vitamin_a": Concept.VITAMIN_A, "mebendezol": Concept.DEWORMING}

_DOSE_COLUMNS = {dose.name.replace("_", ""): dose.name for dose in DOSES_BY_VISIT}
_CHILD_COLUMNS = [
    "person_id",
    "zeir_id",
    "gender",
    "dob",
    "mother_id",
    "child_hiv_expo",
]
_LOCATION_COLUMNS = [
    "fac_id",
    "fac_name",
    "district_id",
    "district_name",
    "province_id",
    "province_name",
]
_PROVIDER_COLUMNS = ["provider_id", "provider_name"]
_FLAG_COLUMNS = ["child_weighed", *_DOSE_COLUMNS, *SERVICE_CONCEPTS]


def build_encounter_report(
    encounters: DataFrame,
    obs: DataFrame,
    persons: DataFrame,
    locations: DataFrame,
    staff: DataFrame,
    concept_names: DataFrame,
) -> DataFrame:
    """Build one row per active encounter with a measurement, dose or service, excluding registrations and updates.

    An encounter without a location falls back to its provider's latest location.
    """
    service_encounters = exclude_demo_provider(
        get_active_encounters(encounters)
    ).filter(~col("encounter_type").isin(EncounterType.BIRTH, EncounterType.UPDATE))
    df = with_care_columns(
        service_encounters.withColumnRenamed("patient_id", "person_id"), obs
    )
    df = skew_join(
        df, _build_child_details(persons, obs, concept_names), "person_id", "inner"
    )
    df = skew_join(
        df,
        get_latest_locations(encounters, "provider_id", "provider_location"),
        "provider_id",
    )
    df = df.withColumn("fac_id", coalesce("location_id", "provider_location"))

    facility_areas = resolve_areas(locations, TAGGED_ONLY).withColumnsRenamed(
        {"location_id": "fac_id", "facility_name": "fac_name"}
    )
    return join_dimension(
        join_dimension(df, facility_areas, "fac_id"),
        get_provider_names(staff),
        "provider_id",
    ).select(
        "encounter_id",
        col("encounter_datetime").alias("encounter_date"),
        *_CHILD_COLUMNS,
        *_LOCATION_COLUMNS,
        *_PROVIDER_COLUMNS,
        flag(col("child_weight").isNotNull()).alias("child_weighed"),
        "child_weight",
        "z_score",
        *[
            flag(has_dose(col("doses"), dose)).alias(column)
            for column, dose in _DOSE_COLUMNS.items()
        ],
        *SERVICE_CONCEPTS,
    )


def with_care_columns(encounters: DataFrame, obs: DataFrame) -> DataFrame:
    """Add weight, z-score, dose and service columns, dropping encounters where all of them are null.

    If both tables are bucketed by encounter, only the doses need a shuffle, because a dose number may be recorded
    under a different encounter than its vaccine.
    """
    agg_exprs = {
        "child_weight": latest_obs(Concept.WEIGHT, "value_numeric"),
        "z_score": latest_obs(Concept.Z_SCORE, "value_numeric"),
        **{
            service: F.max(
                flag(is_concept(concept_id) & (col("value_coded") == Concept.YES))
            )
            for service, concept_id in SERVICE_CONCEPTS.items()
        },
    }
    obs_by_encounter = obs.filter(
        is_concept(Concept.WEIGHT, Concept.Z_SCORE, *SERVICE_CONCEPTS.values())
    ).groupBy("encounter_id")
    obs_by_encounter = obs_by_encounter.agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    doses = (
        get_recorded_doses(obs)
        .groupBy("encounter_id")
        .agg(bit_or(dose_set(col("dose"))).alias("doses"))
    )
    joined = encounters.join(obs_by_encounter, "encounter_id", "left").join(
        doses, "encounter_id", "left"
    )
    return joined.dropna(how="all", subset=[*agg_exprs, "doses"])


def _build_child_details(
    persons: DataFrame, obs: DataFrame, concept_names: DataFrame
) -> DataFrame:
    """Build the report's child columns for every person."""
    hiv_exposure = (
        obs.filter(is_concept(Concept.HIV_EXPOSURE))
        .groupBy("person_id")
        .agg(max_by("value_coded", "obs_id").alias("status_code"))
    )
    details = persons.select(
        "person_id",
        register_id().alias("zeir_id"),
        "gender",
        col("birthdate").alias("dob"),
    )
    details = details.join(hiv_exposure, "person_id", "left")
    details = decode_concept(
        details, concept_names, "status_code", "status", full_names_only=True
    )

    identifiers = persons.select(explode("identifiers.identifier").alias("mother_id"))
    details = mark_matches(
        details.withColumn("mother_id", concat("zeir_id", lit(MOTHER_SUFFIX))),
        identifiers.filter(col("mother_id").endswith(MOTHER_SUFFIX)),
        ["mother_id"],
        "has_mother",
    )
    return details.withColumns(
        {
            "mother_id": when(col("has_mother"), col("mother_id")),
            "child_hiv_expo": recode(lower("status"), HIV_EXPOSURE),
        }
    ).select(*_CHILD_COLUMNS)


def merge_duplicate_rows(report: DataFrame) -> DataFrame:
    """Deduplicate rows with the same child, timestamp and care, and drop rows that have only a z-score.

    Each non-key column is aggregated independently with `max`, so an id and its name can come from different rows.
    """
    agg_columns = ["encounter_id", "z_score", *_LOCATION_COLUMNS, *_PROVIDER_COLUMNS]
    return (
        report.dropna(how="all", subset=_FLAG_COLUMNS)
        .groupBy(*[column for column in report.columns if column not in agg_columns])
        .agg(*[F.max(column).alias(column) for column in agg_columns])
        .select(*report.columns)
    )


def encounter_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per service encounter, with weight, 19 dose flags, services, location and provider."""
    report = build_encounter_report(*read_tables(spark, data_dir, *INPUTS))
    return replace_keyed_table(
        report, resolve_output_dir(spark, output_dir), TABLE, "encounter_id"
    )


def unique_encounter_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the encounter report and a second table with duplicate submissions merged."""
    output_dir = resolve_output_dir(spark, output_dir)
    deduplicated = merge_duplicate_rows(encounter_report(spark, data_dir, output_dir))
    return replace_table(deduplicated.orderBy("encounter_id"), output_dir, UNIQUE_TABLE)
