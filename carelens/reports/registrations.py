"""The child registration report and the civil register, both built from the record system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, coalesce, col, exists, max_by, posexplode

from carelens.clinical.encounters import (
    is_concept,
    get_latest_locations,
    latest_obs,
    exclude_demo_provider,
)
from carelens.clinical.people import (
    home_facility_name,
    is_registered_child,
    register_id,
    register_ids,
)
from carelens.codes import Concept
from carelens.dimensions.concepts import decode_concept
from carelens.dimensions.places import TAGGED_ONLY, resolve_areas, build_location_lookup
from carelens.dimensions.staff import get_provider_names
from carelens.functions.dates import nullify_invalid_date
from carelens.functions.lists import entries, is_active, last_entry
from carelens.functions.text import resolve_other
from carelens.operators.joins import join_dimension, skew_join
from carelens.operators.rows import latest_per_key
from carelens.sources.sinks import replace_keyed_table
from carelens.sources.storage import resolve_output_dir
from carelens.sources.tables import read_tables

TABLE = "facility_registration_report"
INPUTS = ("persons", "obs", "encounters", "locations", "staff", "concept_names")

# Maps each registration form answer to its source concept and obs column.
_ANSWERS = {
    "date_first_seen": (Concept.FIRST_SEEN, "value_datetime"),
    "timestamp_of_registration": (Concept.FIRST_SEEN, "date_created"),
    "form_location": (Concept.FIRST_SEEN, "location_id"),
    "encounter_id": (Concept.FIRST_SEEN, "encounter_id"),
    "birthplace_code": (Concept.PLACE_OF_BIRTH, "value_coded"),
    "exposure_code": (Concept.HIV_EXPOSURE, "value_coded"),
    "birth_facility": (Concept.BIRTH_FACILITY, "value_text"),
    "other_facility": (Concept.OTHER_FACILITY, "value_text"),
}


def build_registration_report(
    persons: DataFrame,
    obs: DataFrame,
    encounters: DataFrame,
    locations: DataFrame,
    staff: DataFrame,
    concept_names: DataFrame,
) -> DataFrame:
    """Build one row per person with a register id, excluding those registered by the demo account.

    The facility comes from the registration form, falling back to the child's latest encounter location and then
    to the facility named in their address.
    """
    name = last_entry("names")
    address = last_entry("addresses")
    children = persons.filter(is_registered_child()).select(
        "person_id",
        register_id().alias("zeir_id"),
        name["given_name"].alias("first_name"),
        name["family_name"].alias("last_name"),
        "gender",
        col("birthdate").alias("dob"),
        resolve_other(address["address3"], address["address5"], ignore_case=True).alias(
            "residential_area"
        ),
        home_facility_name().alias("home_facility"),
    )
    answers = (
        obs.filter(is_concept(*{concept_id for concept_id, _ in _ANSWERS.values()}))
        .groupBy("person_id")
        .agg(
            *[latest_obs(*source).alias(answer) for answer, source in _ANSWERS.items()]
        )
    )
    latest_locations = get_latest_locations(
        encounters.withColumnRenamed("patient_id", "person_id"),
        "person_id",
        "visited_location",
    )
    df = children.join(answers, "person_id", "left").join(
        latest_locations, "person_id", "left"
    )
    df = exclude_demo_provider(
        skew_join(df, encounters.select("encounter_id", "provider_id"), "encounter_id")
    )

    df = join_dimension(
        _with_facilities(df, locations), get_provider_names(staff), "provider_id"
    )
    df = decode_concept(df, concept_names, "birthplace_code", "place_of_birth")
    df = decode_concept(
        df, concept_names, "exposure_code", "hiv_exposure", full_names_only=True
    )
    return df.select(
        "person_id",
        "zeir_id",
        "first_name",
        "last_name",
        "gender",
        "dob",
        nullify_invalid_date(col("date_first_seen")).alias("date_first_seen"),
        "timestamp_of_registration",
        "facility_id",
        col("district_name").alias("district"),
        col("province_name").alias("province"),
        "facility_name",
        "provider_id",
        "provider_name",
        "place_of_birth",
        "health_facility",
        "residential_area",
        "hiv_exposure",
    )


def _with_facilities(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the registration facility, its administrative areas and the `health_facility` where the child was born."""
    home_facility_lookup = build_location_lookup(
        locations, by="name", key="home_facility", home_location="location_id"
    )
    facility_id = coalesce("form_location", "visited_location", "home_location")
    df = join_dimension(df, home_facility_lookup, "home_facility").withColumn(
        "facility_id", facility_id
    )
    facility_areas = resolve_areas(locations, TAGGED_ONLY).withColumnRenamed(
        "location_id", "facility_id"
    )
    df = join_dimension(df, facility_areas, "facility_id")

    birthplace_lookup = build_location_lookup(
        locations, by="uuid", key="birth_facility", birth_facility_name="name"
    )
    birthplace = coalesce(
        TAGGED_ONLY.display_name("birth_facility_name"), "birth_facility"
    )
    health_facility = resolve_other(birthplace, col("other_facility"), ignore_case=True)
    return join_dimension(df, birthplace_lookup, "birth_facility").withColumn(
        "health_facility", health_facility
    )


def build_civil_register(
    persons: DataFrame,
    obs: DataFrame,
    concept_names: DataFrame,
    relationship: str | None = None,
) -> DataFrame:
    """Build one row per active patient who has a name, identifier, address, birthplace and relative on record.

    The `m_` columns describe the most recently entered relative, filtered by `relationship` if one is given.
    """
    name = last_entry("names", is_active)
    address = last_entry("addresses", is_active)
    patients = (
        persons.filter((col("voided") == 0) & exists("identifiers", is_active))
        .select(
            "person_id",
            array_max(entries(register_ids(), is_active)["identifier"]).alias(
                "zeir_id"
            ),
            name.alias("name"),
            address.alias("address"),
            "gender",
            "birthdate",
            "patient_created",
        )
        .dropna(subset=["name", "address", "patient_created"])
    )
    birthplace_obs = obs.filter(is_concept(Concept.PLACE_OF_BIRTH))
    birthplaces = (
        decode_concept(
            birthplace_obs, concept_names, "value_coded", "place", full_names_only=True
        )
        .filter(col("place").isNotNull())
        .groupBy("person_id")
        .agg(max_by("place", "obs_id").alias("birth_location"))
    )
    df = patients.join(birthplaces, "person_id").join(
        _latest_named_relatives(persons, relationship), "person_id"
    )
    return df.select(
        "person_id",
        "zeir_id",
        "name.given_name",
        "name.middle_name",
        "name.family_name",
        "gender",
        "birthdate",
        "birth_location",
        col("address.state_province").alias("province"),
        col("address.county_district").alias("district"),
        col("address.address3").alias("residential_area"),
        col("address.address2").alias("residential_address"),
        col("address.address1").alias("physical_landmark"),
        col("address.address4").alias("health_facility"),
        col("patient_created").alias("date_created"),
        "m_person_id",
        "m_given_name",
        "m_family_name",
        "m_birthdate",
        "m_gender",
    )


def _latest_named_relatives(persons: DataFrame, relationship: str | None) -> DataFrame:
    links = persons.select(
        "person_id", posexplode("relatives").alias("position", "link")
    )
    if relationship:
        links = links.filter(col("link.relationship") == relationship)
    name = last_entry("names")
    relative_details = persons.filter(name.isNotNull()).select(
        col("person_id").alias("m_person_id"),
        name["given_name"].alias("m_given_name"),
        name["family_name"].alias("m_family_name"),
        col("birthdate").alias("m_birthdate"),
        col("gender").alias("m_gender"),
    )
    links = links.select(
        "person_id", "position", col("link.person_a").alias("m_person_id")
    )
    return latest_per_key(
        skew_join(links, relative_details, "m_person_id", "inner"),
        ["person_id"],
        ["position"],
    )


def registration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per registered child, with birth, residence, facility and provider details."""
    report = build_registration_report(*read_tables(spark, data_dir, *INPUTS))
    return replace_keyed_table(
        report, resolve_output_dir(spark, output_dir), TABLE, "person_id"
    )


def civil_register(
    spark: SparkSession, data_dir: str, relationship: str | None = None
) -> DataFrame:
    """List children with address, birthplace and mother, for civil registration."""
    return build_civil_register(
        *read_tables(spark, data_dir, "persons", "obs", "concept_names"), relationship
    )
