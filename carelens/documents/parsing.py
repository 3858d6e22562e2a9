"""Parse raw JSON documents into flat columns in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, transform, when

from carelens.functions.json import parse_leniently, parse_failure_reason
from carelens.functions.lists import first_entry
from carelens.operators.rows import repartition_if_small, with_column_once
from carelens.sources.tables import read_table


@dataclass(frozen=True)
class FormKind:
    """An event category used in reports, with its view name and the `eventType` values that map to it."""

    view: str
    event_types: tuple[str, ...]
    needs_type_event: bool = True


# Vaccination and growth forms match regardless of the document's `type`.
FORM_KINDS = {
    "birth": FormKind("birth_event", ("Birth Registration",)),
    "vaccination": FormKind(
        "vaccination", ("Vaccination", "Out of Area Service - Vaccination"), False
    ),
    "growth": FormKind(
        "growth_monitoring",
        ("Growth Monitoring", "Out of Area Service - Growth Monitoring"),
        False,
    ),
    "service": FormKind("recurring_service", ("Recurring Service",)),
    "death": FormKind("death_event", ("Death",)),
    "aefi": FormKind("aefi_event", ("AEFI",)),
}

# Form kinds that record care given to a child.
CARE_KINDS = ("vaccination", "growth", "service")

# Client and event fields used by the jobs. All are read as strings, so an invalid value cannot affect other fields.
_HEADER_SCHEMA = """
    type: string, serverVersion: string, baseEntityId: string, dateCreated: string,
    identifiers: struct<
        MRS_UUID: string, ZEIR_ID: string, M_ZEIR_ID: string, `EPI ID`: string, `Program Client ID`: string>,
    firstName: string, middleName: string, lastName: string, gender: string, birthdate: string, deathdate: string,
    attributes: struct<Home_Facility: string, inactive: string, lost_to_follow_up: string>,
    relationships: struct<mother: array<string>>,
    addresses: array<struct<addressFields: struct<address2: string, address3: string>>>,
    eventType: string, eventDate: string, formSubmissionId: string, providerId: string, locationId: string
"""
_ANSWERS_SCHEMA = (
    "obs: array<struct<formSubmissionField: string, values: array<string>>>"
)

_PLAIN_FIELDS = {
    "type": "type",
    "server_version": "serverVersion",
    "base_entity_id": "baseEntityId",
    "date_created": "dateCreated",
    "uuid": "identifiers.MRS_UUID",
    "zeir_id": "identifiers.ZEIR_ID",
    "m_zeir_id": "identifiers.M_ZEIR_ID",
    "epi_id": "identifiers.`EPI ID`",
    "program_client_id": "identifiers.`Program Client ID`",
    "first_name": "firstName",
    "middle_name": "middleName",
    "last_name": "lastName",
    "gender": "gender",
    "birth_date": "birthdate",
    "death_date": "deathdate",
    "home_facility": "attributes.Home_Facility",
    "inactive": "attributes.inactive",
    "lost_to_follow_up": "attributes.lost_to_follow_up",
    "event_type": "eventType",
    "event_date": "eventDate",
    "form_submission_id": "formSubmissionId",
    "provider_id": "providerId",
    "location_id": "locationId",
}


def parse_documents(
    raw_df: DataFrame,
    include: Sequence[str] = (),
    with_answers: bool = True,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Flatten the JSON `doc` column to one row per document, retaining the `keep` columns. Supports streaming.

    If a document cannot be parsed as a JSON object, its fields are null and `unparsed` holds the reason. `kind` is a
    key of `FORM_KINDS` or null, and `answers` lists the `(field, value)` of every `obs` element in form order.

    Parsing dominates the cost of document jobs, and the optimizer cannot push filters or projections into it.
    Callers should `include` only the types and form kinds they need, and disable `with_answers` where possible.
    """
    raw_json, doc = col("doc"), col("_doc")
    if include:
        raw_df = raw_df.filter(_may_match_types(raw_json, include))
    parsed = parse_leniently(
        raw_json,
        f"struct<{_HEADER_SCHEMA}{f', {_ANSWERS_SCHEMA}' if with_answers else ''}>",
    )
    address = first_entry(doc["addresses"])["addressFields"]
    documents = with_column_once(raw_df, "_doc", parsed).select(
        *keep,
        when(doc.isNull(), parse_failure_reason(raw_json)).alias("unparsed"),
        *[col(f"_doc.{path}").alias(name) for name, path in _PLAIN_FIELDS.items()],
        address["address3"].alias("health_facility"),
        address["address2"].alias("residential_address"),
        first_entry(doc["relationships"]["mother"]).alias("mother"),
        _form_kind(doc).alias("kind"),
        *(
            [transform(doc["obs"], _parse_answer).alias("answers")]
            if with_answers
            else []
        ),
    )
    kinds = [name for name in include if name in FORM_KINDS]
    types = [name for name in include if name not in FORM_KINDS]
    return (
        documents.filter(col("kind").isin(kinds) | col("type").isin(types))
        if include
        else documents
    )


def read_documents(
    spark: SparkSession, data_dir: str, *include: str, with_answers: bool = True
) -> DataFrame:
    """Read and parse the document store, optionally filtered to the given types and form kinds."""
    return parse_documents(
        repartition_if_small(read_table(spark, data_dir, "doc_store"), "doc_id"),
        include,
        with_answers,
    )


def to_version(text: Column) -> Column:
    """Cast a version string to bigint, also accepting decimal and scientific notation."""
    return coalesce(
        text.try_cast("bigint"), text.try_cast("decimal(19,0)").try_cast("bigint")
    )


def version_number() -> Column:
    """Return a document's `serverVersion` (its arrival time in epoch milliseconds) as a bigint."""
    return to_version(col("server_version"))


def recency_key(id_column: str) -> Column:
    """Build a sort key that orders documents oldest first: by server version (nulls first), then by ID."""
    return struct(version_number().alias("version"), col(id_column).alias("id"))


def _may_match_types(raw_json: Column, include: Sequence[str]) -> Column:
    """Build a raw JSON prefilter for these types and kinds with no false negatives, even with Unicode escapes."""
    names = {
        name
        for key in include
        for name in (FORM_KINDS[key].event_types if key in FORM_KINDS else [key])
    }
    suffixes = [
        name
        for name in sorted(names)
        if not any(name.endswith(other) for other in names - {name})
    ]
    return reduce(
        or_, [raw_json.contains(f'{suffix}"') for suffix in suffixes]
    ) | raw_json.contains("\\u00")


def _form_kind(doc: Column) -> Column:
    def matches_kind(kind: FormKind) -> Column:
        matches_event_type = doc["eventType"].isin(*kind.event_types)
        return (
            matches_event_type & (doc["type"] == "Event")
            if kind.needs_type_event
            else matches_event_type
        )

    return coalesce(
        *[when(matches_kind(kind), name) for name, kind in FORM_KINDS.items()]
    )


def _parse_answer(element: Column) -> Column:
    return struct(
        element["formSubmissionField"].alias("field"),
        first_entry(element["values"]).alias("value"),
    )
