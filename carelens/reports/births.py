"""The birth register: one row per register id, from the document store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc_nulls_first, lit, struct, when

from carelens.codes import DEFAULT_RUN_DATE, DEMO_USERNAME
from carelens.dimensions.concepts import decode_concept
from carelens.dimensions.places import ZONE_FIRST, resolve_areas, build_location_lookup
from carelens.dimensions.staff import BLANK_NAME
from carelens.documents.answers import get_birth_answers
from carelens.documents.attribution import attribute_events
from carelens.documents.parsing import read_documents, recency_key
from carelens.documents.views import Register
from carelens.functions.dates import wall_date, wall_time
from carelens.functions.text import OTHER
from carelens.operators.joins import join_dimension, skew_join
from carelens.operators.rows import latest_per_key
from carelens.sources.sinks import (
    dated_name,
    export_csv,
    select_with_headers,
    replace_table,
)
from carelens.sources.storage import resolve_output_dir, stage_scope
from carelens.sources.tables import read_tables

TABLE = "birth_registration"
EXPORT = "facility_registration_report"

# Maps each register column to its CSV export header.
HEADERS = {
    "zeir_id": "ZEIR ID",
    "gender": "Gender",
    "date_of_birth": "DOB",
    "date_first_seen": "Date first seen",
    "timestamp_of_registration": "Timestamp of registration",
    "facility_id": "Facility of registration ID",
    "facility_name": "Facility of registration name",
    "district": "District",
    "province": "Province",
    "provider_id": "Provider ID",
    "provider_name": "Provider name",
    "place_of_birth": "Place of birth",
    "facility_of_birth": "Facility of Birth",
    "residential_area": "Residential area",
}


def build_birth_register(
    register: Register,
    locations: DataFrame,
    staff: DataFrame,
    concept_names: DataFrame,
    keep_unknown: bool = False,
) -> DataFrame:
    """Build the birth register from the latest registration per register id. Null ids are treated as a single key.

    Registrations by the demo account are excluded, as are those by unknown usernames unless `keep_unknown` is set.
    """
    answers = get_birth_answers(
        _with_registration(register.forms, locations, staff, keep_unknown),
        carried=["registration"],
    )
    registrations = answers.filter(col("registration").isNotNull()).select(
        "base_entity_id",
        "registration.*",
        "first_contact",
        "place_concept",
        "birth_facility",
        "other_birth_facility",
    )
    clients = register.clients.select(
        "base_entity_id",
        "zeir_id",
        "gender",
        wall_date("birth_date").alias("date_of_birth"),
        wall_time("date_created").alias("timestamp_of_registration"),
        col("residential_address").alias("residential_area"),
        recency_key("client_id").alias("client_recency"),
    )
    candidates = skew_join(clients, registrations, "base_entity_id", "inner")
    df = latest_per_key(candidates, ["zeir_id"], ["form_recency", "client_recency"])

    facility_areas = resolve_areas(locations, ZONE_FIRST).withColumnsRenamed(
        {
            "location_id": "facility_id",
            "district_name": "district",
            "province_name": "province",
        }
    )
    birthplace_lookup = build_location_lookup(
        locations, by="uuid", key="birth_facility", birth_facility_name="name"
    )
    df = join_dimension(
        join_dimension(df, facility_areas, "facility_id"),
        birthplace_lookup,
        "birth_facility",
    )
    birthplace = coalesce("birth_facility_name", "birth_facility")
    facility_of_birth = when(
        birthplace == OTHER, col("other_birth_facility")
    ).otherwise(ZONE_FIRST.display_name(birthplace))
    return (
        decode_concept(df, concept_names, "place_concept", "place_of_birth")
        .withColumns(
            {
                "facility_of_birth": facility_of_birth,
                "date_first_seen": col("first_contact"),
            }
        )
        .select(*HEADERS)
    )


def _with_registration(
    forms: DataFrame, locations: DataFrame, staff: DataFrame, keep_unknown: bool
) -> DataFrame:
    """Return birth forms with a `registration` struct (facility, provider, recency), null for ineligible forms."""
    birth_forms = attribute_events(
        forms.filter(col("kind") == "birth"), staff, locations
    )
    is_known_worker = col("worker_id").isNotNull()
    registration = struct(
        "facility_id",
        "provider_id",
        coalesce("worker_name", when(is_known_worker, BLANK_NAME), "provider_id").alias(
            "provider_name"
        ),
        recency_key("event_id").alias("form_recency"),
    )
    is_eligible = ~col("login").eqNullSafe(DEMO_USERNAME) & (
        is_known_worker | lit(keep_unknown)
    )
    return birth_forms.withColumn("registration", when(is_eligible, registration))


def publish_birth_register(
    report: DataFrame, output_dir: str, run_date: date
) -> DataFrame:
    """Overwrite the table and the run date's CSV export, which is sorted by registration time descending, nulls first."""
    published = replace_table(report, output_dir, TABLE)
    sorted_report = published.orderBy(
        desc_nulls_first("timestamp_of_registration"), "zeir_id"
    )
    export_csv(
        select_with_headers(sorted_report, HEADERS),
        output_dir,
        dated_name(EXPORT, run_date),
    )
    return published


@stage_scope()
def birth_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    keep_unknown: bool = False,
) -> DataFrame:
    """Publish the birth register: one row per child id, with facility, provider and birthplace."""
    register = Register.from_documents(
        read_documents(spark, data_dir, "Client", "birth")
    )
    lookups = read_tables(spark, data_dir, "locations", "staff", "concept_names")
    report = build_birth_register(register, *lookups, keep_unknown=keep_unknown)
    return publish_birth_register(
        report, resolve_output_dir(spark, output_dir), run_date
    )
