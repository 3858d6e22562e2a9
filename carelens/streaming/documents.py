"""Incrementally maintain views of the document store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from carelens.documents.parsing import (
    parse_documents,
    read_documents,
    recency_key,
    version_number,
)
from carelens.documents.uploads import (
    get_document_versions,
    explode_envelopes,
    get_upload_messages,
)
from carelens.documents.views import explode_answers, clients
from carelens.functions.dates import wall_date
from carelens.operators.joins import broadcast_if_small
from carelens.operators.rows import latest_per_key
from carelens.sources.catalog import find_published_table, read_published
from carelens.sources.sinks import replace_table
from carelens.sources.storage import materialize, resolve_output_dir
from carelens.streaming.changes import ChangeLog
from carelens.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_aggregate_state,
    run_stream,
    stream_table,
)

INITIAL_ANSWERS = "initial_answers"

_ARRIVAL_TYPE = "struct<message_id: bigint, is_event: boolean, item_index: int>"
_PRECEDENCE_FIELD = (
    f"standing struct<version: bigint, was_stored: boolean, arrival: {_ARRIVAL_TYPE}>"
)
_ENTRY_SCHEMA = f"{_PRECEDENCE_FIELD}, kind string, base_entity_id string, answers array<struct<field: string, value: string>>"
_CLIENT_RECORD_SCHEMA = """
    client_id string, server_version bigint, zeir_id string, first_name string, last_name string, gender string,
    birth_date date, mother string
"""


def answer_log(spark: SparkSession, output_dir: str) -> ChangeLog:
    """Return the change log of uploaded form answers, nested per document so a new version replaces them all.

    Documents without answers also get a row, since their precedence (`standing`) is needed to reject stale versions.
    """
    return ChangeLog(
        spark,
        f"{output_dir}/uploaded_answers",
        ["event_id"],
        f"event_id string, {_ENTRY_SCHEMA}",
    )


def client_log(spark: SparkSession, output_dir: str) -> ChangeLog:
    schema = f"base_entity_id string, {_CLIENT_RECORD_SCHEMA}, versions bigint"
    return ChangeLog(spark, f"{output_dir}/current_clients", ["base_entity_id"], schema)


def _build_answer_entries(documents_df: DataFrame, arrival: Column) -> DataFrame:
    """Build rows for `answer_log`. On a version tie, the stored document takes precedence, then the latest upload."""
    precedence = struct(
        version_number().alias("version"),
        arrival.isNull().alias("was_stored"),
        arrival.alias("arrival"),
    )
    return documents_df.select(
        col("doc_id").alias("event_id"),
        precedence.alias("standing"),
        "kind",
        "base_entity_id",
        when(col("kind").isNotNull(), col("answers")).alias("answers"),
    )


def read_latest_uploads(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each document's highest-precedence upload from the state store, using the `answer_log` schema."""
    schema = f"event_id string, best struct<{_ENTRY_SCHEMA}>, ordering struct<{_PRECEDENCE_FIELD}>"
    return read_aggregate_state(spark, output_dir, schema).select("event_id", "best.*")


def read_current_answers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per current answer without replaying the upload history.

    Only IDs and precedence determine which uploads apply. When there are few, the stored answers are not shuffled.
    """
    initial_df = read_published(spark, output_dir, INITIAL_ANSWERS)
    stored_precedence_df = initial_df.select(
        "event_id", col("standing").alias("stored")
    )
    joined_df = read_latest_uploads(spark, output_dir).join(
        stored_precedence_df, "event_id", "left"
    )
    upserts_df = materialize(
        joined_df.filter("stored IS NULL OR standing > stored").drop("stored")
    )
    unchanged_df = initial_df.join(
        broadcast_if_small(upserts_df.select("event_id")), "event_id", "left_anti"
    )
    return explode_answers(unchanged_df.unionByName(upserts_df))


def apply_uploads(
    documents_df: DataFrame,
    inbox_df: DataFrame,
    output_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Snapshot the documents' answers once, upsert a stream of uploads, and return one row per current answer.

    The highest-precedence version of each document wins, so arrival order does not matter. The state store holds
    message IDs for deduplication and each document's highest-precedence upload, so a late, stale version never
    supersedes it in the change log.
    """
    spark = documents_df.sparkSession
    if not find_published_table(spark, output_dir, INITIAL_ANSWERS):
        replace_table(
            _build_answer_entries(documents_df, lit(None).cast(_ARRIVAL_TYPE)),
            output_dir,
            INITIAL_ANSWERS,
        )
    versions_df = get_document_versions(
        explode_envelopes(get_upload_messages(inbox_df))
    )
    entries_df = _build_answer_entries(
        parse_documents(versions_df, keep=["doc_id", "arrival"]), col("arrival")
    )
    changes_df = latest_per_key(entries_df, ["event_id"], ["standing"])
    run_stream(changes_df, answer_log(spark, output_dir).write, output_dir, pace)
    return read_current_answers(spark, output_dir)


def incremental_view_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Refresh the stored answer views from the upload stream, rewriting only changed documents."""
    inbox_df = stream_table(spark, data_dir, "inbox", pace)
    return apply_uploads(
        read_documents(spark, data_dir),
        inbox_df,
        resolve_output_dir(spark, output_dir),
        pace,
    )


def current_clients(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest client records from the state store without replaying the change log."""
    latest_record_fields = f"newest struct<{_CLIENT_RECORD_SCHEMA}>, recency struct<version: bigint, client_id: string>"
    state_df = read_aggregate_state(
        spark,
        output_dir,
        f"base_entity_id string, {latest_record_fields}, versions bigint",
    )
    return state_df.select("base_entity_id", "newest.*", "versions")


def stream_current_clients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest record for each client from the document stream."""
    output_dir = resolve_output_dir(spark, output_dir)
    record = struct(
        "client_id",
        version_number().alias("server_version"),
        "zeir_id",
        "first_name",
        "last_name",
        "gender",
        wall_date("birth_date").alias("birth_date"),
        "mother",
    )
    changes_df = (
        clients(
            parse_documents(
                stream_table(spark, data_dir, "doc_store", pace),
                ["Client"],
                with_answers=False,
            )
        )
        .filter(col("base_entity_id").isNotNull())
        .groupBy("base_entity_id")
        .agg(
            max_by(record, recency_key("client_id")).alias("newest"),
            count("*").alias("versions"),
        )
        .select("base_entity_id", "newest.*", "versions")
    )
    run_stream(changes_df, client_log(spark, output_dir).write, output_dir, pace)
    return current_clients(spark, output_dir)
