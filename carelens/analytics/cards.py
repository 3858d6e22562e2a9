"""Per-child immunisation history, built from the document store."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_or,
    col,
    count_if,
    date_add,
    datediff,
    inline,
    lit,
    nullif,
    size,
    struct,
    unix_date,
    when,
)

from carelens.codes import DEFAULT_RUN_DATE
from carelens.documents.answers import Field, last_answer, with_doses
from carelens.documents.parsing import read_documents, recency_key
from carelens.functions.dates import wall_date
from carelens.functions.doses import dose_names, has_dose
from carelens.functions.text import normalise_text
from carelens.operators.joins import skew_join
from carelens.operators.rows import latest_where
from carelens.schedule import DOSES, DUE_AGE_DAYS, SUBSTITUTES
from carelens.sources.storage import materialize

# Children are traced until they are five years old, for doses that are more than four weeks overdue.
MAX_TRACING_AGE_DAYS = 1826
OVERDUE_GRACE_DAYS = 28

# Lookback window for linking an adverse event to a vaccination that may have caused it.
REACTION_WINDOW_DAYS = 30


def _latest_client_fields(*fields: str) -> Column:
    """Return an aggregate that selects `fields` from a person's latest client document, or null if there is none."""
    return latest_where(col("type") == "Client", struct(*fields), recency_key("doc_id"))


def _filter_person_documents(documents: DataFrame, *kinds: str) -> DataFrame:
    is_relevant = (col("type") == "Client") | col("kind").isin(*kinds)
    return with_doses(documents.filter(is_relevant & col("base_entity_id").isNotNull()))


def build_vaccination_cards(documents: DataFrame) -> DataFrame:
    """Return one row per child with a register id, with the date each dose was first administered."""
    people = materialize(
        _filter_person_documents(documents, "vaccination")
        .groupBy("base_entity_id")
        .agg(
            _latest_client_fields("zeir_id", "m_zeir_id", "birth_date", "mother").alias(
                "client"
            ),
            *[
                F.min(when(has_dose(col("doses"), name), col("day"))).alias(name)
                for name in DOSES
            ],
        )
        .select("base_entity_id", "client.*", *DOSES)
    )
    mothers = people.filter(col("m_zeir_id").isNotNull()).select(
        col("base_entity_id").alias("mother"), col("m_zeir_id").alias("mother_id")
    )
    return skew_join(
        people.filter(col("zeir_id").isNotNull()), mothers, "mother"
    ).select(
        "base_entity_id",
        "zeir_id",
        wall_date("birth_date").alias("birth_date"),
        "mother_id",
        *DOSES,
        size(array_compact(array(*DOSES))).alias("doses_received"),
    )


def find_overdue_doses(
    documents: DataFrame, run_date: date, due_ages: Mapping[str, int] = DUE_AGE_DAYS
) -> DataFrame:
    """Return one row per child and dose more than four weeks overdue, for living, active children under five."""
    people = (
        _filter_person_documents(documents, "vaccination", "death")
        .groupBy("base_entity_id")
        .agg(
            _latest_client_fields(
                "zeir_id",
                "birth_date",
                "death_date",
                "home_facility",
                "inactive",
                "lost_to_follow_up",
            ).alias("client"),
            bit_or("doses").alias("doses"),
            count_if(col("kind") == "death").alias("death_forms"),
        )
        .select(
            "base_entity_id",
            "doses",
            "death_forms",
            "client.*",
            wall_date("client.birth_date").alias("born_on"),
        )
        .withColumn("age_days", datediff(lit(run_date), "born_on"))
    )
    is_alive = col("death_date").isNull() & (col("death_forms") == 0)
    is_inactive = col("inactive").eqNullSafe("true") | col(
        "lost_to_follow_up"
    ).eqNullSafe("true")
    eligible = people.filter(
        col("zeir_id").isNotNull()
        & (col("age_days") < MAX_TRACING_AGE_DAYS)
        & is_alive
        & ~is_inactive
    )

    missing_doses = [
        when(
            ~has_dose(col("doses"), name, *SUBSTITUTES.get(name, ())),
            struct(lit(name).alias("dose"), lit(due_age).alias("due_age")),
        )
        for name, due_age in due_ages.items()
    ]
    return (
        eligible.select("*", inline(array_compact(array(*missing_doses))))
        .select(
            "base_entity_id",
            "dose",
            "zeir_id",
            "home_facility",
            date_add("born_on", "due_age").alias("due_date"),
            (col("age_days") - col("due_age")).alias("days_overdue"),
        )
        .filter(col("days_overdue") > OVERDUE_GRACE_DAYS)
    )


def link_adverse_events(documents: DataFrame) -> DataFrame:
    """Join each adverse event to the date and doses of the child's latest vaccination in the lookback window."""
    is_adverse_event = col("kind") == "aefi"
    forms = materialize(
        with_doses(documents.filter(col("kind").isin("aefi", "vaccination"))).select(
            when(is_adverse_event, col("doc_id")).alias("event_id"),
            "base_entity_id",
            "day",
            "doses",
            when(
                is_adverse_event, normalise_text(last_answer(Field.REACTION)["value"])
            ).alias("reaction"),
        )
    )
    adverse_events = forms.filter(col("event_id").isNotNull()).drop("doses")
    affected_children = (
        adverse_events.filter(col("base_entity_id") != "")
        .select("base_entity_id")
        .distinct()
    )

    # Aggregate to one row per child and day, so window partitions stay small however many forms a child has.
    daily_doses = (
        skew_join(
            forms.filter(col("day").isNotNull()),
            affected_children,
            "base_entity_id",
            "left_semi",
        )
        .groupBy("base_entity_id", "day")
        .agg(bit_or("doses").alias("doses"))
    )
    lookback_window = (
        Window.partitionBy("base_entity_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-REACTION_WINDOW_DAYS, 0)
    )
    last_vaccination = F.max(when(col("doses") != 0, struct("day", "doses"))).over(
        lookback_window
    )
    recent_vaccinations = daily_doses.select(
        "base_entity_id", "day", last_vaccination.alias("vaccination")
    )
    return skew_join(
        adverse_events, recent_vaccinations, ["base_entity_id", "day"]
    ).select(
        "event_id",
        "base_entity_id",
        col("day").alias("event_date"),
        "reaction",
        col("vaccination.day").alias("vaccination_date"),
        datediff("day", "vaccination.day").alias("days_after"),
        nullif(array_join(dose_names(col("vaccination.doses")), ","), lit("")).alias(
            "doses"
        ),
    )


def immunisation_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each child's immunisation card: the date of each of the 19 doses, in one row."""
    return build_vaccination_cards(
        read_documents(spark, data_dir, "Client", "vaccination")
    )


def overdue_children(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    due_ages: Mapping[str, int] = DUE_AGE_DAYS,
) -> DataFrame:
    """List the doses that living, active children have missed, for tracing by health workers."""
    return find_overdue_doses(
        read_documents(spark, data_dir, "Client", "vaccination", "death"),
        run_date,
        due_ages,
    )


def adverse_events_after_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every adverse event to the child's most recent vaccination in the preceding 30 days."""
    return link_adverse_events(read_documents(spark, data_dir, "aefi", "vaccination"))
