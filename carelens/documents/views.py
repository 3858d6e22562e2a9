"""The fourteen flat views of the document store: events, clients, and the headers and answers of six form kinds."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    lit,
    posexplode,
)

from carelens.documents.parsing import FORM_KINDS, read_documents, recency_key
from carelens.operators.checks import find_duplicate_keys
from carelens.operators.rows import latest_per_key, union_all
from carelens.sources.catalog import get_published_tables
from carelens.sources.sinks import replace_tables
from carelens.sources.storage import materialize, resolve_output_dir, stage_scope

EVENT_FIELDS = (
    "server_version",
    "form_submission_id",
    "base_entity_id",
    "event_date",
    "event_type",
    "provider_id",
    "location_id",
    "date_created",
    "uuid",
)
CLIENT_FIELDS = (
    "server_version",
    "base_entity_id",
    "date_created",
    "zeir_id",
    "epi_id",
    "program_client_id",
    "m_zeir_id",
    "first_name",
    "middle_name",
    "last_name",
    "gender",
    "birth_date",
    "death_date",
    "health_facility",
    "residential_address",
    "home_facility",
    "mother",
)
HEADER_FIELDS = (
    "kind",
    "base_entity_id",
    "event_date",
    "provider_id",
    "location_id",
    "date_created",
)


@dataclass(frozen=True)
class Register:
    """Inputs for document-based reports: the `clients` view and the `forms` of every kind."""

    clients: DataFrame
    forms: DataFrame

    @classmethod
    def from_documents(cls, documents: DataFrame) -> "Register":
        """Materialize the parsed store once, partitioned by kind so each report scan reads only the kinds it needs."""
        fields = dict.fromkeys(
            ("doc_id", "type", *CLIENT_FIELDS, *HEADER_FIELDS, "answers")
        )
        parsed_df = materialize(documents.select(*fields), partition_by=["kind"])
        return cls(clients(parsed_df), forms(parsed_df))

    @classmethod
    def from_views(cls, spark: SparkSession, views_dir: str) -> "Register":
        """Load the register from the views that `store_views` wrote to `views_dir`."""
        views = get_published_tables(spark, views_dir)
        return cls(
            views["client"].read(),
            union_all(views[kind.view].read() for kind in FORM_KINDS.values()),
        )


def select_events(documents: DataFrame) -> DataFrame:
    return documents.filter(col("type") == "Event").select(
        col("doc_id").alias("event_id"), *EVENT_FIELDS
    )


def clients(documents: DataFrame) -> DataFrame:
    return documents.filter(col("type") == "Client").select(
        col("doc_id").alias("client_id"), *CLIENT_FIELDS
    )


def get_latest_clients(clients_df: DataFrame, *fields: str) -> DataFrame:
    """Return `base_entity_id` and the given fields from each person's latest client document."""
    versions = clients_df.dropna(subset=["base_entity_id"]).select(
        "base_entity_id", *fields, recency_key("client_id").alias("_recency")
    )
    return latest_per_key(versions, ["base_entity_id"], ["_recency"]).drop("_recency")


def forms(documents: DataFrame, *kinds: str) -> DataFrame:
    """Return form headers for the given kinds, or for all six by default.

    Each header retains `server_version` and the nested `answers`, so reports do not need to join answers back in.
    """
    return documents.filter(col("kind").isin(*(kinds or FORM_KINDS))).select(
        col("doc_id").alias("event_id"), *HEADER_FIELDS, "server_version", "answers"
    )


def explode_answers(forms_df: DataFrame) -> DataFrame:
    """Explode forms into one row per answer, including answers with a null or duplicate field name."""
    return forms_df.select(
        "*", posexplode("answers").alias("answer_index", "answer")
    ).select(
        "event_id",
        "answer_index",
        "kind",
        "base_entity_id",
        col("answer.field").alias("form_submission_field"),
        col("answer.value").alias("value"),
    )


def has_repeated_field() -> Column:
    fields = array_compact("answers.field")
    return array_size(array_distinct(fields)) < array_size(fields)


def repeated_fields(forms_df: DataFrame) -> DataFrame:
    """Find fields answered more than once in a form. Only forms with duplicate fields are shuffled."""
    answers = explode_answers(forms_df.filter(has_repeated_field()))
    return find_duplicate_keys(answers, ["kind", "event_id", "form_submission_field"])


def build_views(documents: DataFrame) -> dict[str, DataFrame]:
    views = {"event": select_events(documents), "client": clients(documents)}
    for name, kind in FORM_KINDS.items():
        views[kind.view] = forms(documents, name)
        views[f"{kind.view}_obs"] = explode_answers(views[kind.view])
    return views


@stage_scope()
def store_views(documents: DataFrame, views_dir: str) -> dict[str, DataFrame]:
    """Overwrite the fourteen views in `views_dir` and return the stored DataFrames.

    Also writes two data quality tables for follow-up: `malformed_documents` and `repeated_fields`.
    """
    parsed_df = materialize(documents, partition_by=["kind"])
    views = build_views(parsed_df)
    quality_tables = {
        "malformed_documents": parsed_df.select(
            "doc_id", col("unparsed").alias("reason")
        ).dropna(),
        "repeated_fields": repeated_fields(forms(parsed_df)),
    }
    stored_tables = replace_tables(quality_tables | views, views_dir)
    return {name: stored_tables[name] for name in views}


def event_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every event document into one row of string columns."""
    return select_events(read_documents(spark, data_dir, "Event", with_answers=False))


def client_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every client document into one row of string columns."""
    return clients(read_documents(spark, data_dir, "Client", with_answers=False))


def event_header_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the headers of all birth, vaccination, growth, service, death and adverse-event forms."""
    documents = read_documents(spark, data_dir, with_answers=False)
    return documents.filter(col("kind").isNotNull()).select(
        col("doc_id").alias("event_id"), *HEADER_FIELDS
    )


def event_obs_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the forms of all six kinds into one row per answer."""
    return explode_answers(forms(read_documents(spark, data_dir)))


def refresh_document_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and write all fourteen views of the document store, and return the row count of each."""
    views = store_views(
        read_documents(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return union_all(
        view.agg(lit(name).alias("view_name"), count("*").alias("row_count"))
        for name, view in views.items()
    )
