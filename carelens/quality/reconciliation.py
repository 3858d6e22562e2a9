"""Reconcile the two stores: every event document should have one matching encounter with the same date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from carelens.documents.parsing import recency_key
from carelens.documents.views import event_view
from carelens.functions.dates import wall_date
from carelens.sources.tables import read_table


def reconcile(events: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return one status row per UUID in either store, comparing its latest event with its highest-ID encounter."""
    latest_events = (
        events.dropna(subset=["uuid"])
        .groupBy("uuid")
        .agg(
            count("*").alias("event_count"),
            max_by(struct("event_id", "event_date"), recency_key("event_id")).alias(
                "event"
            ),
        )
    )
    latest_encounters = encounters.groupBy("uuid").agg(
        F.max("encounter_id").alias("encounter_id"),
        max_by("voided", "encounter_id").alias("voided"),
        max_by(to_date("encounter_datetime"), "encounter_id").alias("encounter_day"),
    )
    event_day = wall_date("event.event_date")
    status = (
        when(col("encounter_id").isNull(), "only_event")
        .when(col("event").isNull(), "only_encounter")
        .when(col("voided") != 0, "voided")
        .when(event_day.isNull(), "no_date")
        .when(event_day != col("encounter_day"), "date_differs")
        .otherwise("matched")
    )
    return latest_events.join(latest_encounters, "uuid", "full").select(
        "uuid",
        coalesce("event_count", lit(0)).alias("event_count"),
        "event.event_id",
        "encounter_id",
        status.alias("status"),
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile event documents with encounters, reporting missing records, voided encounters and date mismatches."""
    return reconcile(
        event_view(spark, data_dir), read_table(spark, data_dir, "encounters")
    )
