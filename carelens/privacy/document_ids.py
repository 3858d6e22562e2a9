"""Mask the ids and revisions of stored documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, md5, when

from carelens.functions.json import (
    BEYOND_LIMITS,
    bind,
    json_text,
    json_type,
    key_count,
    parse_variant,
    replace_paths,
    to_text,
    parse_failure_reason,
)
from carelens.operators.rows import repartition_if_small, with_column_once
from carelens.sources.sinks import replace_tables
from carelens.sources.storage import materialize, resolve_output_dir
from carelens.sources.tables import read_table

FIRST_REVISION = "1-version"


def _hash_if_string(value: Column) -> Column:
    return when(
        json_type(value) == "string", md5(value.cast("string")).cast("variant")
    ).otherwise(value)


def hash_ids(doc_store: DataFrame) -> DataFrame:
    """Hash `_id` and reset `_rev` in each `doc` where present, and return the documents with the resulting values.

    A document that is not a JSON object passes through unchanged, with a `reason`. One that exceeds the parser's
    limits is set to null, since other programs could still read its original id.
    """
    edits = {("_id",): _hash_if_string, ("_rev",): lit(FIRST_REVISION)}
    edited = col("edited")
    df = with_column_once(
        doc_store,
        "edited",
        bind(parse_variant(col("doc")), lambda value: replace_paths(value, edits)),
    )
    df = with_column_once(df, "top_level_keys", key_count(edited))
    reason = col("reason")
    return df.withColumn(
        "reason", when(isnull("top_level_keys"), parse_failure_reason(col("doc")))
    ).select(
        "doc_id",
        json_text(edited, "$._id").alias("hashed_id"),
        json_text(edited, "$._rev").alias("revision"),
        "top_level_keys",
        "reason",
        when(reason.isNull(), to_text(edited))
        .when(reason != BEYOND_LIMITS, col("doc"))
        .alias("doc"),
    )


def hash_document_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents with hashed ids and reset revisions, and return a per-document summary.

    `hashed_documents` omits the original ids. `unhashed_documents` lists the ids of documents that could not be
    rewritten and may therefore still expose their original id.
    """
    hashed = materialize(
        hash_ids(
            repartition_if_small(read_table(spark, data_dir, "doc_store"), "doc_id")
        )
    )
    tables = {
        "hashed_documents": hashed.select("hashed_id", "doc"),
        "unhashed_documents": hashed.select("doc_id", "reason").dropna(),
    }
    replace_tables(tables, resolve_output_dir(spark, output_dir))
    return hashed.drop("doc", "reason")
