"""The visit report: one row per weighing, dose and service, with child, location, provider and visit ID."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, lit, when

from carelens.codes import DEFAULT_RUN_DATE, Concept
from carelens.dimensions.places import FACILITY_FIRST, resolve_areas
from carelens.documents.answers import Field, get_birth_answers, last_answer
from carelens.documents.attribution import attribute_events
from carelens.documents.parsing import CARE_KINDS, read_documents
from carelens.documents.views import Register, get_latest_clients
from carelens.functions.dates import wall_date
from carelens.functions.doses import dose_of_field
from carelens.functions.text import flag, to_number
from carelens.operators.checks import not_null_rules
from carelens.operators.joins import join_dimension, mark_matches, skew_join
from carelens.operators.numbering import number_rows
from carelens.schedule import DOSES_BY_VISIT
from carelens.sources.sinks import (
    TableWrite,
    dated_name,
    export_csv,
    select_with_headers,
    replace_table,
)
from carelens.sources.storage import resolve_output_dir, stage_scope
from carelens.sources.tables import read_tables

TABLE = "facility_encounters"
INCOMPLETE_TABLE = "facility_encounters_incomplete"
EXPORT = "facility_encounter_report"
DOCUMENTS = ("Client", "birth", *CARE_KINDS)
REQUIRED_COLUMNS = ("encounter_date", "zeir_id", "gender", "visit_id")

# Report columns mapped to their CSV export headers.
HEADERS = {
    "encounter_id": "Encounter ID",
    "encounter_date": "Encounter Date",
    "zeir_id": "ZEIR ID",
    "gender": "Gender",
    "date_of_birth": "Date of Birth",
    "mother_id": "Mother ID",
    "child_hiv_expo": "Child HIV Exposure",
    "facility_name": "Facility Name",
    "district_name": "District Name",
    "province_name": "Province Name",
    "provider_name": "Provider Name",
    "visit_id": "Visit ID",
    "child_weighed": "Child Weighed",
    "child_weight": "Child Weight",
    "z_score": "Z-score",
    "bcg_1": "BCG",
    "opv_0": "OPV0",
    "opv_1": "OPV1",
    "pcv_1": "PCV1",
    "pentavalent_1": "Penta 1",
    "rota_1": "Rota 1",
    "opv_2": "OPV2",
    "pcv_2": "PCV2",
    "pentavalent_2": "Penta2",
    "rota_2": "Rota 2",
    "opv_3": "OPV3",
    "pcv_3": "PCV3",
    "pentavalent_3": "Penta 3",
    "measles_1": "Measles 1",
    "mr_1": "MR1",
    "opv_4": "OPV4",
    "measles_2": "Measles 2",
    "mr_2": "MR2",
    "bcg_2": "BCG2",
    "vitamin_a": "Vitamin A",
    "mebendezol": "Mebendezol",
    "itn": "ITN",
}

# Form field prefix for each recurring service.
SERVICE_PREFIXES = {"vitamin_a": "vit_a", "mebendezol": "deworming_", "itn": "itn_"}

_WEIGHING = "child_weighed"
_FLAG_COLUMNS = {
    _WEIGHING: _WEIGHING,
    **{dose.name: dose.name.replace("penta", "pentavalent") for dose in DOSES_BY_VISIT},
    **{service: service for service in SERVICE_PREFIXES},
}
_VISIT_KEYS = ["encounter_date", "zeir_id", "provider_id"]
_DETAIL_COLUMNS = [
    "care",
    "child_weight",
    "z_score",
    "gender",
    "date_of_birth",
    "mother_id",
    "child_hiv_expo",
    "facility_name",
    "district_name",
    "province_name",
    "provider_name",
]


def build_visit_report(
    register: Register, locations: DataFrame, staff: DataFrame
) -> DataFrame:
    """Build the visit report. Three vaccines given at one visit produce three rows with the same `visit_id`.

    Resubmitted forms are deduplicated. The care type is shuffled as a single column and only expanded into the 23
    flag columns at the end.
    """
    care_records = _extract_care_records(
        _get_care_forms(register.forms, locations, staff).filter(~col("is_demo"))
    )
    facilities = resolve_areas(locations, FACILITY_FIRST).withColumnRenamed(
        "location_id", "facility_id"
    )
    enriched = join_dimension(
        skew_join(care_records, _children(register), "base_entity_id", "inner"),
        facilities,
        "facility_id",
    )
    numbered = number_rows(
        enriched.select(*_VISIT_KEYS, *_DETAIL_COLUMNS),
        order=_VISIT_KEYS,
        tie_break=_DETAIL_COLUMNS,
        row_number="encounter_id",
        dense_rank="visit_id",
        distinct=True,
    )
    flags = {
        column: flag(col("care") == care_type)
        for care_type, column in _FLAG_COLUMNS.items()
    }
    return numbered.withColumns(flags).select(*HEADERS)


def _get_care_forms(
    forms: DataFrame, locations: DataFrame, staff: DataFrame
) -> DataFrame:
    return attribute_events(
        forms.filter(col("kind").isin(*CARE_KINDS)), staff, locations
    )


def _extract_care_records(care_forms: DataFrame) -> DataFrame:
    """Explode care forms into one row per answer that records a weighing, a dose or a service."""
    is_growth = col("kind") == "growth"
    form_columns = [
        "event_id",
        "base_entity_id",
        "encounter_date",
        "provider_id",
        "provider_name",
        "facility_id",
        "z_score",
    ]
    answers = care_forms.withColumns(
        {
            "encounter_date": wall_date("event_date"),
            "z_score": when(is_growth, to_number(last_answer(Field.Z_SCORE)["value"])),
        }
    ).select(*form_columns, "kind", inline("answers"))
    classified = answers.select(
        *form_columns,
        _classify_care(col("kind"), col("field"), col("value")).alias("care"),
        when(is_growth, to_number(col("value"))).alias("child_weight"),
    )
    has_measurement = coalesce("child_weight", "z_score").isNotNull()
    return classified.filter(
        col("care").isNotNull() & ((col("care") != _WEIGHING) | has_measurement)
    )


def _classify_care(kind: Column, field: Column, value: Column) -> Column:
    """Return the care type recorded by an answer, or null if there is none."""
    service = coalesce(
        *[
            when(field.startswith(prefix), name)
            for name, prefix in SERVICE_PREFIXES.items()
        ]
    )
    was_provided = value.startswith(str(Concept.YES)) & ~field.endswith("dose")
    return (
        when((kind == "growth") & (field == Field.WEIGHT), _WEIGHING)
        .when(kind == "vaccination", dose_of_field(field))
        .when((kind == "service") & was_provided, service)
    )


def _children(register: Register) -> DataFrame:
    """Return one row per client with a register ID, including their latest details, mother's ID and HIV exposure."""
    clients = get_latest_clients(
        register.clients, "zeir_id", "m_zeir_id", "gender", "birth_date", "mother"
    )
    children = clients.dropna(subset=["zeir_id"])
    mothers = (
        clients.select("base_entity_id", "m_zeir_id")
        .dropna()
        .toDF("mother", "mother_id")
    )
    exposure = get_birth_answers(register.forms).select(
        "base_entity_id", col("hiv_exposed").alias("child_hiv_expo")
    )
    return skew_join(
        children.join(exposure, "base_entity_id", "left"), mothers, "mother"
    ).select(
        "base_entity_id",
        "zeir_id",
        "gender",
        wall_date("birth_date").alias("date_of_birth"),
        "mother_id",
        "child_hiv_expo",
    )


def find_excluded_forms(
    register: Register, locations: DataFrame, staff: DataFrame
) -> DataFrame:
    """Return the care forms excluded from the report, each with the first `reason` that applies."""
    care_forms = _get_care_forms(register.forms, locations, staff)
    clients = get_latest_clients(register.clients, "zeir_id").withColumn(
        "is_client", lit(True)
    )
    reason = (
        when(col("is_demo"), "demo_account")
        .when(col("is_client").isNull(), "no_client")
        .when(col("zeir_id").isNull(), "no_register_id")
        .when(~col("records_care"), "no_care_recorded")
    )
    flagged_forms = mark_matches(
        care_forms, _extract_care_records(care_forms), ["event_id"], "records_care"
    )
    return (
        skew_join(flagged_forms, clients, "base_entity_id")
        .select(
            "event_id",
            "kind",
            "base_entity_id",
            "provider_id",
            "facility_id",
            reason.alias("reason"),
        )
        .filter(col("reason").isNotNull())
    )


def is_incomplete() -> Column:
    return col("encounter_date").isNull() | col("gender").isNull()


def publish_visit_report(
    report: DataFrame, output_dir: str, run_date: date
) -> DataFrame:
    """Replace the table and the daily export. Rows missing a date or gender are kept and listed for correction."""
    published = replace_table(
        TableWrite(report, rules=not_null_rules(*REQUIRED_COLUMNS)), output_dir, TABLE
    )
    export_csv(
        select_with_headers(published, HEADERS),
        output_dir,
        dated_name(EXPORT, run_date),
    )
    incomplete = published.filter(is_incomplete()).select(
        "encounter_id", "zeir_id", "encounter_date", "gender"
    )
    replace_table(incomplete, output_dir, INCOMPLETE_TABLE)
    return published


@stage_scope()
def visit_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish every weighing, dose and service in the document store, with child, location, provider and visit."""
    register = Register.from_documents(read_documents(spark, data_dir, *DOCUMENTS))
    report = build_visit_report(
        register, *read_tables(spark, data_dir, "locations", "staff")
    )
    return publish_visit_report(report, resolve_output_dir(spark, output_dir), run_date)


def visit_report_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vaccination, growth and service forms excluded from the visit report, with the reason for each."""
    register = Register.from_documents(read_documents(spark, data_dir, *DOCUMENTS))
    return find_excluded_forms(
        register, *read_tables(spark, data_dir, "locations", "staff")
    )
