"""Detect client names and register numbers in fields that masking does not cover."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    flatten,
    format_string,
    inline,
    length,
    lit,
    lower,
    map_entries,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from carelens.functions.json import bind, parse_leniently
from carelens.functions.text import normalise_text
from carelens.operators.joins import skew_join
from carelens.privacy.mapping import filter_client_records
from carelens.sources.storage import materialize
from carelens.sources.tables import read_table

IDENTIFYING_COLUMNS = ("first_name", "last_name", "unique_id")

# Shorter values would match inside ordinary words and cause false positives.
MIN_VALUE_LENGTH = 4

# Up to this many values per entity, each is compared with each of the entity's texts. Above it, use a substring join.
MAX_VALUES_TO_SCAN = 64

_BODY_SCHEMA = """struct<
    obs: array<struct<formSubmissionField: string, values: array<string>>>,
    addresses: array<struct<addressFields: map<string, string>>>
>"""


def find_leaks(records: DataFrame) -> DataFrame:
    """Return `(record_id, field, leaked)` for each form answer or address that contains its own client's PII."""
    values = _identifying_values(records)
    texts = materialize(_extract_searchable_texts(records))
    hot_keys = (
        values.groupBy("base_entity_id")
        .count()
        .filter(col("count") > MAX_VALUES_TO_SCAN)
        .drop("count")
    )

    scan_values = skew_join(values, hot_keys, "base_entity_id", "left_anti")
    scan_hits = skew_join(texts, scan_values, "base_entity_id", "inner").filter(
        col("text").contains(col("value"))
    )
    join_hits = _match_by_substring_join(
        texts, skew_join(values, hot_keys, "base_entity_id", "left_semi")
    )
    columns = ["record_id", "field", "leaked"]
    return scan_hits.select(columns).unionByName(join_hits.select(columns)).distinct()


def _match_by_substring_join(texts: DataFrame, values: DataFrame) -> DataFrame:
    """Find the same matches as a pairwise `contains` check, for entity ids shared by many client records.

    Each text is exploded into all substrings whose length matches a value's, and these are equi-joined to the values.
    """
    lengths = values.select(
        "base_entity_id", length("value").alias("length")
    ).distinct()
    substrings = regexp_extract_all(
        "text", format_string("(?s)(?=(.{%d}))", "length"), 1
    )
    candidates = skew_join(texts, lengths, "base_entity_id", "inner").select(
        "record_id",
        "base_entity_id",
        "field",
        explode(array_distinct(substrings)).alias("value"),
    )
    return skew_join(candidates, values, ["base_entity_id", "value"], "inner")


def _identifying_values(records: DataFrame) -> DataFrame:
    return (
        filter_client_records(records)
        .unpivot("base_entity_id", list(IDENTIFYING_COLUMNS), "leaked", "value")
        .withColumn("value", normalise_text("value"))
        .filter(
            col("base_entity_id").isNotNull() & (length("value") >= MIN_VALUE_LENGTH)
        )
        .distinct()
    )


def _extract_searchable_texts(records: DataFrame) -> DataFrame:
    """Return `(record_id, base_entity_id, field, text)` for each event answer value and client address field."""

    def text_struct(field: Column, text: Column) -> Column:
        return struct(
            coalesce(field, lit("")).alias("field"), lower(text).alias("text")
        )

    def extract_obs_texts(obs: Column) -> Column:
        return transform(
            obs["values"], lambda value: text_struct(obs["formSubmissionField"], value)
        )

    def extract_address_texts(address: Column) -> Column:
        return transform(
            map_entries(address["addressFields"]),
            lambda kv: text_struct(kv["key"], kv["value"]),
        )

    def extract_body_texts(body: Column) -> Column:
        obs_texts = when(
            col("kind") == "event", transform(body["obs"], extract_obs_texts)
        )
        return flatten(
            array_compact(
                obs_texts.otherwise(transform(body["addresses"], extract_address_texts))
            )
        )

    searchable = records.filter(
        col("kind").isin("event", "client") & col("base_entity_id").isNotNull()
    )
    texts = inline(bind(parse_leniently(col("body"), _BODY_SCHEMA), extract_body_texts))
    return searchable.select("record_id", "base_entity_id", texts).filter(
        length("text") >= MIN_VALUE_LENGTH
    )


def masking_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client names and register numbers in form answers and addresses, without exposing the values."""
    return find_leaks(read_table(spark, data_dir, "core_records"))
