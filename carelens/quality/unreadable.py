"""Checks for unparseable dates and numbers, which the reports treat as null."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
    when,
)

from carelens.documents.answers import Field
from carelens.documents.parsing import read_documents
from carelens.functions.dates import wall_time
from carelens.functions.text import to_number

# Expected data type of date and numeric answers, keyed by form kind and field.
TYPED_ANSWERS = {
    ("birth", Field.FIRST_CONTACT): "date",
    ("birth", Field.BIRTH_WEIGHT): "number",
    ("growth", Field.WEIGHT): "number",
    ("growth", Field.Z_SCORE): "number",
}

# Sentinel `answer_index` for values that come from a top-level key rather than an answer.
TOP_LEVEL = -1


def find_unreadable(documents: DataFrame) -> DataFrame:
    """Return `(doc_id, field, answer_index, expected, raw_value)` for each non-null, unparseable date or number."""

    def build_entry(
        field: Column, index: Column, expected_type: Column, raw_value: Column
    ) -> Column:
        struct_fields = {
            "field": field,
            "answer_index": index,
            "expected": expected_type,
            "raw_value": raw_value,
        }
        entry = struct(*[column.alias(name) for name, column in struct_fields.items()])
        return when(expected_type.isNotNull() & raw_value.isNotNull(), entry)

    def build_date_entry(key: str, column: str, condition: Column) -> Column:
        return build_entry(
            lit(key), lit(TOP_LEVEL), when(condition, "date"), col(column)
        )

    def build_answer_entry(answer: Column, index: Column) -> Column:
        expected_types = [
            when((col("kind") == kind) & (answer["field"] == field), type_name)
            for (kind, field), type_name in TYPED_ANSWERS.items()
        ]
        return build_entry(
            answer["field"], index, coalesce(*expected_types), answer["value"]
        )

    is_client = col("type") == "Client"
    is_form = col("kind").isNotNull()
    date_entries = array(
        build_date_entry("birthdate", "birth_date", is_client),
        build_date_entry("deathdate", "death_date", is_client),
        build_date_entry("eventDate", "event_date", is_form),
        build_date_entry("dateCreated", "date_created", is_client | is_form),
    )
    entries = array_compact(
        concat(
            date_entries, transform(coalesce("answers", array()), build_answer_entry)
        )
    )
    is_unparseable = when(
        col("expected") == "date", wall_time("raw_value").isNull()
    ).otherwise(to_number(col("raw_value")).isNull())
    return documents.select("doc_id", inline(entries)).filter(is_unparseable)


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List date and numeric strings that would fail type conversion on load, so that they can be corrected."""
    return find_unreadable(read_documents(spark, data_dir))
