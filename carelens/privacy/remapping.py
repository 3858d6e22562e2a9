"""Propagate new client ids to the records that reference those clients."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from carelens.functions.json import json_text, key_count, parse_variant, rewrite_json
from carelens.operators.checks import require_primary_key
from carelens.operators.joins import skew_join
from carelens.operators.rows import update_where, with_column_once
from carelens.sources.sinks import replace_table
from carelens.sources.storage import resolve_output_dir
from carelens.sources.tables import read_as_stored, read_table

DEPENDENT_KINDS = ("event", "action", "alert", "media")

# Top-level JSON key that holds the client id in a record's body.
CLIENT_KEY = "baseEntityId"
ALERT_CLIENT_KEY = "entityId"


def _is_alert() -> Column:
    return col("kind") == "alert"


def remap_records(records: DataFrame, mapping: DataFrame) -> DataFrame:
    """Apply an `(original_id, generated_id)` mapping once, and add a `remapped` flag.

    Records are matched only on the `base_entity_id` column. On a match, the body's client key is overwritten
    regardless of its value, and a malformed body is set to null because it would leak the original id.
    """
    new_id = col("generated_id")
    body = col("body")
    id_lookup = mapping.select(
        col("original_id").alias("base_entity_id"), "generated_id"
    )
    new_body = when(
        _is_alert(), rewrite_json(body, {(ALERT_CLIENT_KEY,): new_id})
    ).otherwise(rewrite_json(body, {(CLIENT_KEY,): new_id}))
    joined = skew_join(records, id_lookup, "base_entity_id").withColumn(
        "remapped", new_id.isNotNull()
    )
    return update_where(
        joined, col("remapped"), {"base_entity_id": new_id, "body": new_body}
    ).drop("generated_id")


def publish_remapped(
    records: DataFrame, mapping: DataFrame, output_dir: str
) -> DataFrame:
    """Write events, actions, alerts and media with a one-to-one id mapping applied, and return their client ids."""
    require_primary_key(mapping, "original_id")
    require_primary_key(mapping, "generated_id")
    remapped = remap_records(
        records.filter(col("kind").isin(*DEPENDENT_KINDS)), mapping
    )
    stored = replace_table(remapped, output_dir, "remapped_records")
    body = col("parsed")
    body_entity_id = when(
        _is_alert(), json_text(body, f"$.{ALERT_CLIENT_KEY}")
    ).otherwise(json_text(body, f"$.{CLIENT_KEY}"))
    return with_column_once(stored, "parsed", parse_variant(col("body"))).select(
        "record_id",
        "kind",
        "base_entity_id",
        body_entity_id.alias("body_entity_id"),
        key_count(body).alias("body_keys"),
        "remapped",
    )


def remap_client_references(
    spark: SparkSession,
    data_dir: str,
    mapping_table: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply a stored id mapping to both the columns and the JSON bodies of events, actions, alerts and media."""
    records = read_table(spark, data_dir, "core_records")
    folder, name = posixpath.split(str(mapping_table).rstrip("/"))
    return publish_remapped(
        records,
        read_as_stored(spark, folder or ".", name),
        resolve_output_dir(spark, output_dir),
    )
