"""Date consistency checks: dose schedule errors, dose/encounter date mismatches and care recorded after death."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    datediff,
    get,
    inline,
    least,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from carelens.clinical.doses import given_doses, get_vaccinations
from carelens.clinical.encounters import get_active_encounters
from carelens.codes import EncounterType
from carelens.documents.parsing import CARE_KINDS, read_documents
from carelens.functions.dates import wall_date
from carelens.operators.joins import mark_matches, skew_join
from carelens.schedule import DOSES, MINIMUM_INTERVAL_DAYS
from carelens.sources.storage import materialize
from carelens.sources.tables import read_tables


def find_schedule_errors(obs: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return one row per dose and error (`repeated`, `no_previous_dose`, `too_soon`), ignoring same-day duplicates."""
    doses = (
        given_doses(obs, encounters)
        .select("patient_id", "vaccine", "number", "dose", "day")
        .distinct()
    )
    # Each window partition has at most one row per dose and calendar day, however many records the child has.
    series_window = Window.partitionBy("patient_id", "vaccine").orderBy(
        unix_date("day")
    )

    def days_since_dose(dose_number: Column, include_same_day: bool) -> Column:
        frame = series_window.rangeBetween(
            Window.unboundedPreceding, 0 if include_same_day else -1
        )
        dose_numbers = range(max(dose.number for dose in DOSES.values()) + 1)
        last_dose_dates = [
            F.max(when(col("number") == n, col("day"))).over(frame)
            for n in dose_numbers
        ]
        return datediff("day", get(array(*last_dose_dates), dose_number.cast("int")))

    def build_error(name: str, condition: Column, gap_days: Column) -> Column:
        return when(
            condition, struct(lit(name).alias("problem"), gap_days.alias("gap_days"))
        )

    dose_intervals = doses.withColumns(
        {
            "since_same": days_since_dose(col("number"), include_same_day=False),
            "since_previous": days_since_dose(col("number") - 1, include_same_day=True),
        }
    )
    since_same = col("since_same")
    since_previous = col("since_previous")
    requires_previous = col("number") > 1
    errors = array(
        build_error("repeated", since_same.isNotNull(), since_same),
        build_error(
            "no_previous_dose",
            requires_previous & since_previous.isNull(),
            since_previous,
        ),
        build_error(
            "too_soon",
            requires_previous & (since_previous < MINIMUM_INTERVAL_DAYS),
            since_previous,
        ),
    )
    return dose_intervals.select(
        "patient_id",
        "dose",
        col("day").alias("dose_date"),
        inline(array_compact(errors)),
    )


def find_date_mismatches(obs: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return vaccinations whose `date_given` does not exactly match the encounter timestamp.

    The activity report omits these doses, or attributes them to another visit if `matches_other_visit` is true.
    """
    days_apart = datediff(to_date("encounter_datetime"), to_date("date_given"))
    mismatch_type = (
        when(days_apart.isNull(), "missing")
        .when(days_apart == 0, "time_only")
        .otherwise("other_day")
    )
    mismatched = get_vaccinations(obs, encounters).filter(
        ~col("date_given").eqNullSafe(col("encounter_datetime"))
    )
    visits = get_active_encounters(
        encounters, EncounterType.BIRTH, EncounterType.GROWTH, EncounterType.VACCINATION
    ).select(
        col("patient_id").alias("person_id"),
        col("encounter_datetime").alias("date_given"),
    )
    return mark_matches(
        mismatched, visits, ["person_id", "date_given"], "matches_other_visit"
    ).select(
        "obs_id",
        "encounter_id",
        "encounter_datetime",
        "date_given",
        mismatch_type.alias("mismatch"),
        days_apart.alias("days_apart"),
        "matches_other_visit",
    )


def find_care_after_death(documents: DataFrame) -> DataFrame:
    """Return care forms dated after the child's earliest death date in any client record or death form."""
    is_care = col("kind").isin(*CARE_KINDS)
    death_date = least(
        when(col("type") == "Client", wall_date("death_date")),
        when(col("kind") == "death", wall_date("event_date")),
    )
    document_dates = materialize(
        documents.filter(col("base_entity_id") != "").select(
            col("doc_id").alias("event_id"),
            "base_entity_id",
            "kind",
            when(is_care, wall_date("event_date")).alias("event_date"),
            death_date.alias("died_on"),
        )
    )
    death_records = document_dates.filter(col("died_on").isNotNull())
    earliest_death_dates = death_records.groupBy("base_entity_id").agg(
        F.min("died_on").alias("death_date")
    )
    return (
        skew_join(
            document_dates.drop("died_on"),
            earliest_death_dates,
            "base_entity_id",
            "inner",
        )
        .withColumn("days_after", datediff("event_date", "death_date"))
        .filter(col("days_after") > 0)
    )


def dose_schedule_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find doses that were repeated, given too soon or given without the previous dose."""
    return find_schedule_errors(*read_tables(spark, data_dir, "obs", "encounters"))


def dose_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vaccinations whose date differs from the encounter timestamp, which the activity report may omit."""
    return find_date_mismatches(*read_tables(spark, data_dir, "obs", "encounters"))


def services_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services recorded for children after their death, a sign of misattributed records."""
    return find_care_after_death(read_documents(spark, data_dir, with_answers=False))
