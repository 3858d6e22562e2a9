"""Split tablet upload envelopes into tables and upsert their documents into the document store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from carelens.documents.parsing import to_version
from carelens.functions.json import (
    BEYOND_LIMITS,
    as_object,
    parse_exactly,
    parse_leniently,
    parse_variant,
    restore_numbers,
    parse_failure_reason,
)
from carelens.operators.rows import (
    latest_per_key,
    repartition_if_small,
    with_column_once,
)
from carelens.sources.files import read_envelope_files
from carelens.sources.sinks import replace_tables
from carelens.sources.storage import materialize, resolve_output_dir, stage_scope
from carelens.sources.tables import flatten_sources, read_table

UPLOAD_CHANNEL = "sync"

# Maps each envelope array to its item kind, in the order the items are applied.
_ARRAY_TO_KIND = {"clients": "client", "events": "event", "stocks": "stock"}

_HEADER_SCHEMA = """struct<
    _id: string, id: string, _rev: string, revision: string, type: string, baseEntityId: string, serverVersion: string
>"""

# Schema of each ingested table, excluding the item's identifier columns.
ITEM_SCHEMAS = {
    "client": """struct<
        firstName: string, middleName: string, lastName: string, gender: string, birthdate: string,
        birthdateApprox: boolean, deathdate: string, deathdateApprox: boolean, dateCreated: string,
        dateEdited: string, identifiers: map<string, string>, attributes: map<string, string>,
        relationships: map<string, array<string>>,
        addresses: array<struct<addressType: string, addressFields: map<string, string>>>
    >""",
    "event": """struct<
        eventType: string, entityType: string, formSubmissionId: string, providerId: string, locationId: string,
        eventDate: string, dateCreated: string, dateEdited: string, duration: bigint, version: bigint,
        identifiers: map<string, string>,
        obs: array<struct<
            fieldType: string, fieldDataType: string, fieldCode: string, parentCode: string,
            formSubmissionField: string, values: array<string>, set: array<string>,
            humanReadableValues: array<string>>>
    >""",
    "stock": """struct<
        vaccine_type_id: string, transaction_type: string, providerid: string, to_from: string, value: int,
        date_created: bigint, date_updated: bigint, dateCreated: string, identifier: bigint, version: bigint
    >""",
}


def get_upload_messages(inbox: DataFrame) -> DataFrame:
    """Return the `(message_id, body)` of each upload, deduplicating redelivered messages."""
    return (
        inbox.filter(col("channel") == UPLOAD_CHANNEL)
        .select("message_id", "body")
        .dropDuplicates(["message_id"])
    )


def explode_envelopes(messages: DataFrame) -> DataFrame:
    """Explode each envelope into one row per document, or a single row of kind `rejected` if it is invalid.

    A valid envelope is a strict JSON object with at least one of the three arrays, which may contain only
    objects. `doc` is the document's full JSON, or the body of a rejected envelope. Columns other than `body`
    are passed through.
    """
    body = col("body")
    passthrough_columns = [column for column in messages.columns if column != "body"]

    def parse_arrays(element_type: str) -> Column:
        fields = ", ".join(f"{name}: array<{element_type}>" for name in _ARRAY_TO_KIND)
        return parse_exactly(body, f"struct<{fields}>")

    def build_item(kind: str, index: Column, doc: Column) -> Column:
        return struct(
            lit(kind).alias("kind"), index.alias("item_index"), doc.alias("doc")
        )

    def extract_items(name: str) -> Column:
        raw_docs = coalesce(col("_texts")[name], array())
        return transform(
            raw_docs,
            lambda doc, index: build_item(
                _ARRAY_TO_KIND[name], index, restore_numbers(doc)
            ),
        )

    # A string schema cannot distinguish objects from strings, so parse twice: for structure, then for raw JSON.
    parsed_df = with_column_once(
        messages, "_shapes", parse_arrays("struct<id: string>")
    )
    validated_df = with_column_once(
        parsed_df, "_texts", parse_arrays("string")
    ).withColumn("reason", _rejection_reason(body, col("_shapes")))
    is_valid = col("reason").isNull()
    items = when(is_valid, concat(*map(extract_items, _ARRAY_TO_KIND))).otherwise(
        array(build_item("rejected", lit(0), body))
    )
    exploded_df = validated_df.select(*passthrough_columns, "reason", inline(items))
    return _with_header(exploded_df, when(is_valid, col("doc")))


def _rejection_reason(body: Column, envelope: Column) -> Column:
    arrays = array_compact(array(*[envelope[name] for name in _ARRAY_TO_KIND]))
    has_null_element = exists(flatten(arrays), lambda element: element.isNull())
    return (
        when(
            envelope.isNull() & (parse_failure_reason(body) == BEYOND_LIMITS),
            "beyond the parser's limits",
        )
        .when(
            envelope.isNull() & as_object(parse_variant(body)).isNull(),
            "not a JSON object",
        )
        .when(
            envelope.isNull() | has_null_element,
            "clients, events and stocks must be arrays of objects",
        )
        .when(size(arrays) == 0, "no clients, events or stocks")
    )


def _with_header(df: DataFrame, doc: Column) -> DataFrame:
    """Add the columns that identify a document version. Tablets send `id` and `revision` for `_id` and `_rev`."""
    header = col("_head")
    fields = {
        "doc_id": coalesce(header["_id"], header["id"]),
        "revision": coalesce(header["_rev"], header["revision"]),
        "doc_type": header["type"],
        "base_entity_id": header["baseEntityId"],
        "server_version": to_version(header["serverVersion"]),
    }
    new_columns = {
        name: value for name, value in fields.items() if name not in df.columns
    }
    return (
        with_column_once(df, "_head", parse_leniently(doc, _HEADER_SCHEMA))
        .withColumns(new_columns)
        .drop("_head")
    )


def get_document_versions(items: DataFrame) -> DataFrame:
    """Return uploaded clients and events that have a `doc_id`, adding `arrival` as a tiebreaker for equal versions."""
    arrival = struct(
        "message_id", (col("kind") == "event").alias("is_event"), "item_index"
    )
    items_with_id = items.filter(
        col("kind").isin("client", "event") & col("doc_id").isNotNull()
    )
    return items_with_id.withColumn("arrival", arrival)


def merge_uploads(doc_store: DataFrame, items: DataFrame) -> DataFrame:
    """Return the store with uploads upserted, plus each document's `outcome` and the `message_id` that changed it.

    The latest upload of a document replaces the stored one only if its `serverVersion` is strictly higher, with
    null sorting lowest. The merge is therefore idempotent.
    """
    fields = ["doc", "doc_type", "revision", "server_version"]
    versions = get_document_versions(items).select("doc_id", "arrival", *fields)
    latest_uploads = latest_per_key(
        versions, ["doc_id"], ["server_version", "arrival"]
    ).select("doc_id", "arrival.message_id", struct(*fields).alias("upload"))
    existing_df = _with_header(doc_store, col("doc")).select(
        "doc_id", struct(*fields).alias("stored")
    )

    is_newer = struct("upload.server_version") > struct("stored.server_version")
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(is_newer, "updated")
        .otherwise("kept")
    )
    is_changed = col("outcome") != "kept"
    return (
        existing_df.join(latest_uploads, "doc_id", "full")
        .withColumn("outcome", outcome)
        .withColumn(
            "survivor", when(is_changed, col("upload")).otherwise(col("stored"))
        )
        .select(
            "doc_id",
            "outcome",
            when(is_changed, col("message_id")).alias("message_id"),
            "survivor.*",
        )
    )


def _get_rejected_envelopes(items: DataFrame) -> DataFrame:
    source_columns = [
        column for column in ("message_id", "file_path") if column in items.columns
    ]
    return items.filter(col("kind") == "rejected").select(
        *source_columns, "reason", col("doc").alias("body")
    )


def _parse_items(items: DataFrame, kind: str) -> DataFrame:
    filtered_df = items.filter(col("kind") == kind)
    parsed_df = with_column_once(
        filtered_df, "_typed", parse_leniently(col("doc"), ITEM_SCHEMAS[kind])
    )
    return parsed_df.select("*", "_typed.*").drop("_typed", "doc", "kind", "reason")


def ingest_upload_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    envelope_dir: str | None = None,
) -> DataFrame:
    """Split uploaded envelopes into client, event and stock tables, quarantine invalid ones, and list every item.

    Reads envelopes from the files in `envelope_dir` if given, and otherwise from the inbox's uploads.
    """
    if envelope_dir:
        messages = read_envelope_files(spark, envelope_dir)
    else:
        messages = get_upload_messages(read_table(spark, data_dir, "inbox"))
    items = materialize(explode_envelopes(messages), partition_by=["kind"])
    tables = {
        f"uploaded_{name}": _parse_items(items, kind)
        for name, kind in _ARRAY_TO_KIND.items()
    }
    replace_tables(
        tables | {"rejected_envelopes": _get_rejected_envelopes(items)},
        resolve_output_dir(spark, output_dir),
    )
    return items.select(
        "message_id",
        "kind",
        "item_index",
        "doc_id",
        "revision",
        "base_entity_id",
        "server_version",
    )


@stage_scope()
def upsert_uploaded_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded clients and events into the document store, keeping the latest version of each.

    The first run starts from the input store. Later runs start from the `doc_store` in the output directory, so
    nightly uploads accumulate. An interrupted run leaves that store unchanged.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    items = materialize(
        explode_envelopes(get_upload_messages(read_table(spark, data_dir, "inbox")))
    )
    items_without_id = items.filter(
        col("kind").isin("client", "event") & col("doc_id").isNull()
    )
    quarantine_tables = {
        "rejected_envelopes": _get_rejected_envelopes(items),
        "documents_without_id": items_without_id.select(
            "message_id", "kind", "item_index", "doc"
        ),
    }
    merged_df = merge_uploads(
        repartition_if_small(
            read_table(spark, flatten_sources(output_dir, data_dir), "doc_store"),
            "doc_id",
        ),
        items,
    )
    return replace_tables({"doc_store": merged_df, **quarantine_tables}, output_dir)[
        "doc_store"
    ].drop("doc")
