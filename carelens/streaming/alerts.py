"""Streaming alerts, with retractions, for children not gaining weight and events with no matching encounter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bit_get,
    col,
    explode,
    expr,
    lit,
    pmod,
    struct,
    to_date,
    unix_date,
    when,
)

from carelens.clinical.weights import get_plausible_weights
from carelens.documents.parsing import parse_documents, version_number
from carelens.documents.views import select_events
from carelens.functions.dates import (
    timestamp_ntz_to_micros,
    micros_to_timestamp_ntz,
    local_time,
)
from carelens.operators.rows import union_all
from carelens.sources.storage import list_partition_values, resolve_output_dir, touch
from carelens.streaming.changes import WITHDRAWN, ChangeLog
from carelens.streaming.processors import (
    MICROS_PER_DAY,
    RECEIPT_BOUNDS_SCHEMA,
    ReceiptMatcher,
    combine_receipts,
)
from carelens.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_aggregate_state,
    read_map_state,
    run_stream,
    stream_table,
)

# Enough bits to represent every day in the timestamp range.
_DAY_BITS = 28
_BIT_CANDIDATE_COLUMNS = [f"without_bit_{bit}" for bit in range(_DAY_BITS)]
# Events and receipts are grouped by uuid hash bucket and time bucket. A batch then loads state only for the time
# buckets it has records in, and a heavily skewed uuid is split by time.
_UUID_BUCKETS = 256
_TIME_BUCKET_MICROS = 16 * MICROS_PER_DAY


def weight_alert_log(spark: SparkSession, output_dir: str) -> ChangeLog:
    schema = "person_id bigint, weighed_on date, weight double, previous_on date, previous_weight double"
    return ChangeLog(spark, f"{output_dir}/weight_alerts", ["person_id"], schema)


def unpushed_log(spark: SparkSession, output_dir: str) -> ChangeLog:
    schema = "event_id string, uuid string, event_type string, stored_at timestamp_ntz"
    return ChangeLog(spark, f"{output_dir}/unpushed_events", ["event_id"], schema)


def _candidate_weighings(weights_df: DataFrame) -> DataFrame:
    """Aggregate each person's `latest` measurement and a fixed number of candidates for the previous measurement day.

    An earlier day number has a 0 at the most significant bit where it differs from the latest one. Keeping, for each
    bit, the latest measurement among days with that bit unset therefore always captures the previous measurement day.
    """
    day = to_date("obs_datetime")
    measurement = struct(day.alias("day"), "obs_id", "weight")
    day_number = unix_date(day) + (1 << _DAY_BITS - 1)
    latest_per_bit = [
        F.max(when(bit_get(day_number, lit(bit)) == 0, measurement))
        for bit in range(_DAY_BITS)
    ]
    return (
        weights_df.groupBy("person_id")
        .agg(F.max(measurement), *latest_per_bit)
        .toDF("person_id", "latest", *_BIT_CANDIDATE_COLUMNS)
    )


def _build_weight_alerts(candidates_df: DataFrame) -> DataFrame:
    """Compare each person's last two measurement days, retracting the alert if there is only one or weight increased."""
    earlier_measurements = F.filter(
        array(*_BIT_CANDIDATE_COLUMNS),
        lambda candidate: candidate["day"] < col("latest.day"),
    )
    comparison_df = candidates_df.withColumn(
        "previous", array_max(earlier_measurements)
    ).select(
        "person_id",
        col("latest.day").alias("weighed_on"),
        "latest.weight",
        col("previous.day").alias("previous_on"),
        col("previous.weight").alias("previous_weight"),
    )
    should_retract = col("previous_weight").isNull() | (
        col("weight") > col("previous_weight")
    )
    return comparison_df.withColumn(WITHDRAWN, should_retract)


def current_weight_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Derive the active alerts from the state store without replaying the change log."""
    measurement_fields = ", ".join(
        f"{name} struct<day: date, obs_id: bigint, weight: double>"
        for name in ("latest", *_BIT_CANDIDATE_COLUMNS)
    )
    candidates_df = read_aggregate_state(
        spark, output_dir, f"person_id bigint, {measurement_fields}"
    )
    return _build_weight_alerts(candidates_df).filter(~col(WITHDRAWN)).drop(WITHDRAWN)


def stream_weight_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain alerts for children whose latest measurement shows no weight gain."""
    output_dir = resolve_output_dir(spark, output_dir)
    candidates_df = _candidate_weighings(
        get_plausible_weights(stream_table(spark, data_dir, "obs", pace))
    )
    run_stream(
        _build_weight_alerts(candidates_df),
        weight_alert_log(spark, output_dir).write,
        output_dir,
        pace,
    )
    return current_weight_alerts(spark, output_dir)


def unpushed_changes(
    documents_df: DataFrame, encounters_df: DataFrame, shares: int = 1
) -> DataFrame:
    """Match events to encounters, emitting unmatched events in each batch and retracting them once matched."""
    events_df = select_events(documents_df).select(
        "uuid",
        "event_id",
        "event_type",
        timestamp_ntz_to_micros(local_time(version_number())),
    )
    events_df = events_df.toDF("uuid", "event_id", "event_type", "time").withColumns(
        {
            "stretch": expr(f"time div {_TIME_BUCKET_MICROS}"),
            "share": pmod(F.hash("event_id"), shares),
        }
    )
    receipts_df = encounters_df.select(
        "uuid", to_date("date_created"), timestamp_ntz_to_micros("date_created")
    )
    receipt_bounds_df = receipts_df.toDF("uuid", "day", "time").mapInArrow(
        combine_receipts, RECEIPT_BOUNDS_SCHEMA
    )
    overlapping_buckets = expr(
        f"sequence((time - {MICROS_PER_DAY}) div {_TIME_BUCKET_MICROS}, (time + {MICROS_PER_DAY}) div {_TIME_BUCKET_MICROS})"
    )
    receipts_df = (
        receipt_bounds_df.select(
            "uuid", explode(array_distinct(array("time_min", "time_max"))).alias("time")
        )
        .withColumn("stretch", explode(overlapping_buckets))
        .withColumn("share", explode(lit(list(range(shares)))))
    )
    combined_df = union_all([events_df, receipts_df]).dropna(subset=["uuid", "time"])
    group_keys = ["uuid_group", "stretch", "share"]
    combined_df = combined_df.withColumn(
        "uuid_group", pmod(F.hash("uuid"), _UUID_BUCKETS)
    ).select(*group_keys, *ReceiptMatcher.FIELDS)

    schema = f"event_id string, uuid string, event_type string, time bigint, {WITHDRAWN} boolean"
    changes_df = combined_df.groupBy(*group_keys).transformWithState(
        ReceiptMatcher(), schema, "update", "none"
    )
    return changes_df.withColumn("stored_at", micros_to_timestamp_ntz("time"))


def stream_unpushed_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    shares: int = 1,
) -> DataFrame:
    """Stream documents and encounters, tracking events that did not reach the record system within a day.

    An event stays in the state store until an encounter matches it. A stream-stream outer join would require
    watermarks, and would then drop rows whenever one source runs ahead of the other.

    `shares` is the salt count. If many events have the same uuid and time, it spreads them over that many tasks, at the
    cost of replicating every receipt to each. The state depends on it, so it cannot change when the stream resumes.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    if shares < 1 or set(list_partition_values(spark, output_dir, "_shares")) - {
        str(shares)
    }:
        raise ValueError(
            f"The stream in {output_dir} cannot go on with {shares} shares."
        )
    touch(spark, f"{output_dir}/_shares={shares}")
    documents_df = parse_documents(
        stream_table(spark, data_dir, "doc_store", pace), ["Event"], with_answers=False
    )
    changes_df = unpushed_changes(
        documents_df, stream_table(spark, data_dir, "encounters", pace), shares
    )
    run_stream(changes_df, unpushed_log(spark, output_dir).write, output_dir, pace)

    schema = "uuid_group int, stretch bigint, share int, uuid string, event_id string, event_type string, time bigint"
    unmatched_df = read_map_state(spark, output_dir, ReceiptMatcher.STATE, schema)
    return unmatched_df.select(
        "event_id",
        "uuid",
        "event_type",
        micros_to_timestamp_ntz("time").alias("stored_at"),
    )
