"""Validate the ID lists sent by tablets and report which records are missing from the document store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    create_map,
    explode,
    forall,
    lit,
    lower,
    sort_array,
    try_variant_get,
    when,
    zeroifnull,
)

from carelens.documents.parsing import read_documents, recency_key
from carelens.documents.uploads import UPLOAD_CHANNEL
from carelens.functions.json import as_array, has_value, json_type, parse_variant
from carelens.operators.joins import skew_join
from carelens.operators.rows import repartition_if_small, with_column_once
from carelens.sources.sinks import replace_tables
from carelens.sources.storage import materialize, resolve_output_dir, stage_scope
from carelens.sources.tables import read_table

# Maps each ID kind to the message array that lists it.
_KIND_TO_ARRAY = {"client": "clients", "event": "events"}


def extract_listed_ids(inbox: DataFrame) -> DataFrame:
    """Return distinct `(message_id, kind, listed_id)` rows from messages whose two arrays contain only strings."""
    id_lists = {
        kind: try_variant_get("message", f"$.{array}", "variant")
        for kind, array in _KIND_TO_ARRAY.items()
    }

    def is_id_list(value: Column) -> Column:
        return ~has_value(value) | forall(
            as_array(value), lambda element: json_type(element) == "string"
        )

    uploads = inbox.filter(col("channel") == UPLOAD_CHANNEL)
    messages = with_column_once(uploads, "message", parse_variant(col("body")))
    ids_by_kind = create_map(
        *[
            arg
            for kind, ids in id_lists.items()
            for arg in (lit(kind), ids.try_cast("array<string>"))
        ]
    )
    return (
        messages.filter(is_id_list(id_lists["client"]) & is_id_list(id_lists["event"]))
        .select("message_id", explode(ids_by_kind).alias("kind", "ids"))
        .select("message_id", "kind", explode("ids").alias("listed_id"))
        .distinct()
    )


def look_up_ids(listed_ids: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each ID's count of matching `documents`, the latest match's `doc_id`, and a `resend` flag.

    Tablets identify clients by entity ID and forms by submission ID.
    """
    is_client = col("type") == "Client"
    join_key = when(is_client, col("base_entity_id")).otherwise(
        col("form_submission_id")
    )
    stored_ids = (
        documents.filter(col("type").isin("Client", "Event"))
        .groupBy(lower("type").alias("kind"), join_key.alias("listed_id"))
        .agg(
            count("*").alias("documents"),
            F.max(recency_key("doc_id"))["id"].alias("doc_id"),
        )
    )
    result_columns = {
        "documents": zeroifnull("documents"),
        "resend": col("documents").isNull(),
    }
    return skew_join(listed_ids, stored_ids, ["kind", "listed_id"]).withColumns(
        result_columns
    )


@stage_scope()
def validate_synced_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the IDs sent by tablets and write one reply per message listing the clients and forms to resend."""
    documents = read_documents(spark, data_dir, "Client", "Event", with_answers=False)
    validated_ids = materialize(
        look_up_ids(
            extract_listed_ids(
                repartition_if_small(read_table(spark, data_dir, "inbox"), "message_id")
            ),
            documents,
        )
    )

    def collect_missing_ids(kind: str) -> Column:
        return sort_array(
            collect_list(when(col("resend") & (col("kind") == kind), col("listed_id")))
        )

    replies = validated_ids.groupBy("message_id").agg(
        *[
            collect_missing_ids(kind).alias(array)
            for kind, array in _KIND_TO_ARRAY.items()
        ]
    )
    tables = {"sync_replies": replies, "validated_ids": validated_ids}
    return replace_tables(tables, resolve_output_dir(spark, output_dir))[
        "validated_ids"
    ]
