"""Sessionization of each provider's encounters into upload sessions, separated by an inactivity gap.

Spark's `session_window` closes sessions at the watermark, but here a row may be months late and still merge two
sessions, so a stateful processor maintains them instead. Patients are tracked separately, with the patient id in the
key, so that no state entry has to hold a whole set of patients, even for a high-volume provider.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count_distinct,
    explode,
    inline,
    lit,
    pmod,
    sequence,
)

from carelens.functions.dates import timestamp_ntz_to_micros, micros_to_timestamp_ntz
from carelens.operators.joins import skew_join
from carelens.operators.rows import union_all
from carelens.sources.storage import resolve_output_dir
from carelens.streaming.changes import WITHDRAWN, ChangeLog
from carelens.streaming.processors import SESSION_SCHEMA, SessionMerger, combine_slots
from carelens.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_map_state,
    run_stream,
    stream_table,
)

MAX_GAP_MINUTES = 30

_MAX_GAP_MICROS = MAX_GAP_MINUTES * 60_000_000


def session_log(spark: SparkSession, output_dir: str) -> ChangeLog:
    schema = """
        provider_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, encounters bigint,
        oldest_visit timestamp_ntz
    """
    return ChangeLog(
        spark,
        f"{output_dir}/provider_sessions",
        ["provider_id", "session_start"],
        schema,
    )


def patient_slot_log(spark: SparkSession, output_dir: str) -> ChangeLog:
    """Return the change log of distinct patients per provider and time slot. A slot spans the maximum session gap."""
    keys = ["provider_id", "slot", "patient_id"]
    return ChangeLog(
        spark,
        f"{output_dir}/session_patients",
        keys,
        ", ".join(f"{key} bigint" for key in keys),
    )


def _time_slot(time_col: str) -> Column:
    return call_function(
        "div",
        timestamp_ntz_to_micros(time_col)
        - pmod(timestamp_ntz_to_micros(time_col), _MAX_GAP_MICROS),
        lit(_MAX_GAP_MICROS),
    )


def _format_sessions(df: DataFrame) -> DataFrame:
    time_cols = {
        "session_start": "first",
        "session_end": "last",
        "oldest_visit": "oldest_visit",
    }
    return df.withColumns(
        {name: micros_to_timestamp_ntz(micros) for name, micros in time_cols.items()}
    ).drop("first", "last")


def session_changes(encounters: DataFrame) -> DataFrame:
    """Return the sessions updated or retracted by each micro-batch. All `encounters` must have a provider."""
    arrivals = encounters.select(
        "provider_id",
        _time_slot("date_created").alias("slot"),
        timestamp_ntz_to_micros("date_created").alias("first"),
        timestamp_ntz_to_micros("date_created").alias("last"),
        lit(1).cast("bigint").alias("encounters"),
        timestamp_ntz_to_micros("encounter_datetime").alias("oldest_visit"),
    )
    by_provider = arrivals.mapInArrow(
        combine_slots, arrivals.schema.toNullable()
    ).groupBy("provider_id")
    schema = f"provider_id bigint, {SESSION_SCHEMA}, {WITHDRAWN} boolean"
    return _format_sessions(
        by_provider.transformWithState(
            SessionMerger(_MAX_GAP_MICROS), schema, "update", "none"
        )
    )


def read_current_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current sessions from the state store without scanning the change log."""
    value_schema = f"sessions array<struct<{SESSION_SCHEMA}>>"
    state = read_map_state(
        spark,
        output_dir,
        SessionMerger.STATE,
        f"provider_id bigint, page bigint, {value_schema}",
    )
    return _format_sessions(state.select("provider_id", inline("sessions")).distinct())


def with_patient_counts(sessions: DataFrame, patient_slots: DataFrame) -> DataFrame:
    """Count the distinct patients in each session. No two sessions of a provider share a slot."""
    session_slots = sessions.withColumn(
        "slot",
        explode(sequence(_time_slot("session_start"), _time_slot("session_end"))),
    )
    joined = skew_join(
        patient_slots.select("provider_id", "slot", "patient_id"),
        session_slots,
        ["provider_id", "slot"],
        "inner",
    )
    counts = joined.groupBy(*sessions.columns).agg(
        count_distinct("patient_id").alias("patients")
    )
    return counts.select(
        "provider_id",
        "session_start",
        "session_end",
        "encounters",
        "patients",
        "oldest_visit",
    )


def stream_provider_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each provider's upload sessions from encounters, which may arrive out of order."""
    output_dir = resolve_output_dir(spark, output_dir)
    sessions = session_log(spark, output_dir)
    patient_slots = patient_slot_log(spark, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        patient_slots.write(
            batch_df.filter(col("slot").isNotNull()).select(*patient_slots.keys),
            batch_id,
        )
        sessions.write(batch_df.filter(col("slot").isNull()), batch_id)

    encounters = stream_table(spark, data_dir, "encounters", pace).filter(
        col("provider_id").isNotNull()
    )
    new_patient_slots = (
        encounters.withColumn("slot", _time_slot("date_created"))
        .select(*patient_slots.keys)
        .dropDuplicates()
    )
    run_stream(
        union_all([session_changes(encounters), new_patient_slots]),
        write_batch,
        output_dir,
        pace,
    )
    return with_patient_counts(
        read_current_sessions(spark, output_dir), patient_slots.changes()
    )
