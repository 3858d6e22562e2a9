"""Approximate aggregations using sketches of bounded size: distinct children reached and frequent form answers."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    from_json,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    to_json,
    when,
    year,
)

from carelens.clinical.encounters import get_active_encounters
from carelens.codes import CARE_ENCOUNTERS
from carelens.dimensions.places import UNKNOWN_LOCATION_ID
from carelens.documents.parsing import read_documents
from carelens.sources.sinks import replace_table
from carelens.sources.storage import materialize, resolve_output_dir
from carelens.sources.tables import read_table

# A HyperLogLog sketch with 2^14 buckets takes about 8 kB and has a standard error of 0.8%.
SKETCH_BUCKET_BITS = 14

# Sentinel value for rollup rows that cover all locations or all years.
ROLLUP_ALL = 0

# Minimum share of all answers for an answer to be frequent. The estimation error is below `FREQUENCY_TOLERANCE` of
# all answers, so the threshold is lowered by that amount to avoid false negatives.
MIN_FREQUENT_SHARE = 0.002
FREQUENCY_TOLERANCE = 0.00025

# With this many counters, the frequent-items sketch has a maximum error of 3.5 / 2^14 of all items.
_MAX_TRACKED_ITEMS = 12_000
# Longer answers are hashed first, which bounds the sketch's size in bytes as well as in counters.
_MAX_ITEM_BYTES = 256
# Per-task sketches are pre-merged into this many groups to cap the number that the final task receives.
_MERGE_GROUPS = 256


def build_child_sketches(encounters: DataFrame) -> DataFrame:
    """Return the care encounter count and a mergeable HyperLogLog sketch of patient ids per location and year."""
    return (
        get_active_encounters(encounters, *CARE_ENCOUNTERS)
        .fillna(UNKNOWN_LOCATION_ID, ["location_id"])
        .groupBy("location_id", year("day").alias("year"))
        .agg(
            count("*").alias("encounters"),
            hll_sketch_agg("patient_id", SKETCH_BUCKET_BITS).alias("sketch"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct children per location and year, per location, per year and overall."""
    level = lit(["location_year", "location", "year", "total"])[
        grouping_id().cast("int")
    ]
    return (
        sketches.cube("location_id", "year")
        .agg(
            level.alias("level"),
            F.sum("encounters").alias("encounters"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("children"),
        )
        .fillna(ROLLUP_ALL, ["location_id", "year"])
        .select("level", "location_id", "year", "encounters", "children")
    )


def find_frequent_answers(documents: DataFrame) -> DataFrame:
    """Find the `(field, value)` pairs that make up at least `MIN_FREQUENT_SHARE` of all event answers.

    Only one sketch per task is shuffled. The document store is rescanned only if a hashed long answer is frequent.
    """
    answers = (
        documents.filter(col("type") == "Event").select(inline("answers")).dropna()
    )
    item = when(octet_length("text") > _MAX_ITEM_BYTES, sha2("text", 256)).otherwise(
        col("text")
    )
    items = answers.select(to_json(array("field", "value")).alias("text")).withColumn(
        "item", item
    )
    threshold = MIN_FREQUENT_SHARE - FREQUENCY_TOLERANCE
    max_frequent_items = math.ceil(1 / (threshold - FREQUENCY_TOLERANCE))
    sketches = (
        items.withColumn("merger", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(item, {_MAX_TRACKED_ITEMS})").alias(
                "sketch"
            ),
            count("*").alias("answers"),
        )
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS}), {max_frequent_items})"
    )
    frequent_items = materialize(
        sketches.groupBy(lit("all"))
        .agg(top_k.alias("top"), F.sum("answers").alias("total_answers"))
        .select(inline("top"), "total_answers")
        .filter(col("count") >= threshold * col("total_answers"))
    )

    is_digest = ~col("item").startswith("[")
    resolved_items = frequent_items.filter(~is_digest).withColumn("text", col("item"))
    digests = frequent_items.filter(is_digest)
    if not digests.isEmpty():
        # Safe to broadcast: there are at most `max_frequent_items` digests.
        resolved_items = resolved_items.unionByName(
            items.join(broadcast(digests), "item").distinct()
        )
    answer = from_json("text", "array<string>")
    return resolved_items.select(
        answer[0].alias("field"),
        answer[1].alias("value"),
        col("count").alias("estimated_count"),
        "total_answers",
    )


def approx_children_reached(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch of the children served per location and year, then roll them up into distinct count estimates."""
    sketches = build_child_sketches(read_table(spark, data_dir, "encounters"))
    return estimate_reach(
        replace_table(
            sketches, resolve_output_dir(spark, output_dir), "children_sketches"
        )
    )


def approx_frequent_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent form answers in the document store, such as defaults and stuck values, in bounded memory."""
    return find_frequent_answers(read_documents(spark, data_dir))
