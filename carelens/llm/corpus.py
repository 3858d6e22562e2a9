"""Corpus table access and row-handling helpers shared by all operators.

A documents table has an integer `doc_id` and a `text` column. Both are nullable and ids may be duplicated. Operators
pass other columns through unchanged, unless an output column with the same name replaces them.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from carelens.operators.joins import broadcast_if_small, skew_join
from carelens.operators.rows import repartition_if_small
from carelens.sources.storage import materialize
from carelens.sources.tables import get_extract_path

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_extract_path(data_dir, name))


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with an operator's temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Expand the `row` struct and append `new_cols`, replacing existing columns with the same name."""
    passthrough_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in new_cols
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in passthrough_cols],
        *[value.alias(name) for name, value in new_cols.items()]
    )


def with_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the named fields of a struct expression as columns, evaluating the expression once."""
    packed_df = df.select(pack_row(), struct_col.alias("result"))
    return unpack_row(packed_df, **{name: col("result")[name] for name in field_names})


def text_or_empty(column: Column | str = "text") -> Column:
    return coalesce(column, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. `translate` is slow, so it runs only on non-ASCII text that contains A-Z."""
    return (
        when(octet_length(text) == length(text), lower(text))
        .when(
            text.rlike("[A-Z]"),
            translate(text, string.ascii_uppercase, string.ascii_lowercase),
        )
        .otherwise(text)
    )


def total_bytes(df: DataFrame, column: str = "text") -> int:
    return df.agg(F.sum(octet_length(column))).first()[0] or 0


@dataclass(frozen=True)
class KeyedDocuments:
    """Documents keyed by a non-null `row_key`, shared only by rows with the same id and text.

    `rows` holds `row_key` and `row` for every input row. `distinct` is `rows` deduplicated by key.
    """

    rows: DataFrame
    distinct: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> "KeyedDocuments":
        """Key documents by `doc_id`, which compresses well, falling back to a hash for null or duplicate ids."""
        doc_id = col("doc_id").cast("bigint").alias("doc_id")
        counts_df = docs.groupBy(doc_id).count()
        ambiguous_ids_df = materialize(
            counts_df.filter(col("doc_id").isNull() | (col("count") > 1))
        )
        if ambiguous_ids_df.isEmpty():
            rows = docs.select(doc_id.alias("row_key"), pack_row())
            return cls(rows, rows)

        joined_df = skew_join(
            docs.select(doc_id, pack_row()),
            broadcast_if_small(ambiguous_ids_df),
            "doc_id",
            null_safe=True,
        )
        is_unique = col("count").isNull()
        row_key = when(is_unique, col("doc_id")).otherwise(
            xxhash64("doc_id", text_or_empty("row.text"))
        )
        keyed_df = joined_df.withColumn("row_key", row_key)
        deduped_df = (
            keyed_df.filter(~is_unique)
            .groupBy("row_key")
            .agg(min_by("row", to_json("row")).alias("row"))
        )
        return cls(
            keyed_df.select("row_key", "row"),
            keyed_df.filter(is_unique).select("row_key", "row").union(deduped_df),
        )

    @property
    def texts(self) -> DataFrame:
        """One row of `row_key`, `doc_id` and `text` per key, with null text replaced by an empty string."""
        doc_id = col("row.doc_id").cast("bigint").alias("doc_id")
        return self.distinct.select(
            "row_key", doc_id, text_or_empty("row.text").alias("text")
        )

    def joined(self, results: DataFrame) -> DataFrame:
        """Left join the input rows to `results` on `row_key`."""
        return skew_join(self.rows, results, "row_key")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless already configured. The JVM and Python each buffer several batches."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "8000000b")


def sort_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Sort within partitions so that a retried task produces the same batches."""
    configure_arrow_batch_size(df.sparkSession)
    return repartition_if_small(df, keys[0]).sortWithinPartitions(*keys)
