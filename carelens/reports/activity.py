"""The facility activity report: child visits with age, sex, growth and dose flags, and its monthly totals."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    to_date,
    when,
)

from carelens.clinical.doses import get_vaccinations
from carelens.clinical.encounters import get_active_encounters, is_concept, latest_obs
from carelens.clinical.people import card_numbers, is_registered_child, register_id
from carelens.clinical.weights import with_previous_weight
from carelens.codes import DEFAULT_RUN_DATE, Concept, EncounterType
from carelens.dimensions.staff import get_provider_names
from carelens.functions.dates import age_months, month_start
from carelens.functions.doses import dose_of_number, dose_set, has_dose
from carelens.functions.lists import last_entry
from carelens.functions.text import flag, normalise_sex
from carelens.operators.joins import join_dimension, skew_join
from carelens.operators.rows import union_all
from carelens.sources.sinks import dated_name, export_csv, replace_keyed_table
from carelens.sources.storage import materialize, resolve_output_dir, stage_scope
from carelens.sources.tables import read_tables

TABLE = "facility_activity_report"
INPUTS = ("encounters", "obs", "persons", "locations", "staff")

# Maps each report column to its dose. The ministry's form has a full immunisation field that no rule populates,
# and counts only the plain measles vaccine.
DOSE_COLUMNS = {
    "bcg_dose_lt_1yr": "bcg_1",
    "opv_dose_0": "opv_0",
    "opv_dose_1": "opv_1",
    "opv_dose_2": "opv_2",
    "opv_dose_3": "opv_3",
    "opv_dose_4": "opv_4",
    "pentavalent_dose_1": "penta_1",
    "pentavalent_dose_2": "penta_2",
    "pentavalent_dose_3": "penta_3",
    "pcv_dose_1": "pcv_1",
    "pcv_dose_2": "pcv_2",
    "pcv_dose_3": "pcv_3",
    "rv_dose_1": "rota_1",
    "rv_dose_2": "rota_2",
    "measles_mr_dose_1": "measles_1",
    "immunised_fully": None,
    "measles_mr_dose_2": "measles_2",
}

# Maps each monthly summary column to its flags. A visit is counted if any of the flags is set.
MONTHLY_COUNTS = {
    "under_1": ("lt_12_months_male", "lt_12_months_female"),
    "aged_1_to_4": ("btwn_12_59_months_male", "btwn_12_59_months_female"),
    "outside_catchment": ("from_outside_catchment_area",),
    "weighed": ("weighed_0_23_months", "weighed_24_59_months"),
    "no_weight_gain": ("no_weight_gain_0_23_months", "no_weight_gain_24_59_months"),
    "bcg": ("bcg_dose_lt_1yr",),
    "opv_3": ("opv_dose_3",),
    "pentavalent_1": ("pentavalent_dose_1",),
    "pentavalent_3": ("pentavalent_dose_3",),
    "measles_1": ("measles_mr_dose_1",),
}

_VISIT_KEYS = ["patient_id", "encounter_datetime"]


def build_activity_report(
    encounters: DataFrame,
    obs: DataFrame,
    persons: DataFrame,
    locations: DataFrame,
    staff: DataFrame,
    run_date: date,
    match_on_date: bool = False,
) -> DataFrame:
    """Build the activity report. Ages are calculated as of the run date, not the visit date.

    Each row includes all care given to the child at that timestamp, regardless of which form recorded it. Doses are
    matched to visits on the exact `date_given` timestamp, or on the calendar day if `match_on_date` is set.
    """
    enriched_encounters = materialize(_encounters_with_obs(encounters, obs, locations))
    visit_aggregates = _aggregate_visits(enriched_encounters, encounters, obs)
    if match_on_date:
        day_window = Window.partitionBy("patient_id", to_date("encounter_datetime"))
        visit_aggregates = visit_aggregates.withColumn(
            "doses", bit_or("doses").over(day_window)
        )

    registration_times = (
        enriched_encounters.filter(_is_reportable(EncounterType.BIRTH))
        .groupBy("patient_id")
        .agg(
            F.min("encounter_datetime").alias("first_birth_form"),
            F.max("encounter_datetime").alias("last_birth_form"),
        )
    )
    df = enriched_encounters.filter(
        _is_reportable(
            EncounterType.BIRTH, EncounterType.VACCINATION, EncounterType.GROWTH
        )
    )
    df = skew_join(df, visit_aggregates, _VISIT_KEYS, "inner")
    df = skew_join(
        df,
        _children_with_cards(persons).join(registration_times, "patient_id", "left"),
        "patient_id",
        "inner",
    )

    providers = get_provider_names(staff).withColumn(
        "known_provider_id", col("provider_id")
    )
    location_names = locations.select("location_id", col("name").alias("location_name"))
    visits = join_dimension(
        df.filter(_is_visit_representative()), providers, "provider_id"
    )
    return _select_report_columns(
        join_dimension(visits, location_names, "location_id"), run_date
    )


def _encounters_with_obs(
    encounters: DataFrame, obs: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return active encounters that have at least one obs, enriched with catchment and weight columns."""
    is_weight = is_concept(Concept.WEIGHT)
    is_catchment = is_concept(Concept.OUTSIDE_CATCHMENT)
    obs_aggregates = obs.groupBy("encounter_id").agg(
        F.max(when(is_catchment, col("value_boolean"))).alias(
            "from_outside_catchment_area"
        ),
        bool_or(is_weight & col("value_numeric").isNotNull()).alias("has_weight"),
        latest_obs(Concept.WEIGHT, "value_numeric").alias("weight"),
    )
    active_encounters = get_active_encounters(encounters).select(
        "encounter_id", "encounter_type", *_VISIT_KEYS, "location_id", "provider_id"
    )
    known_locations = locations.select("location_id", lit(True).alias("is_placed"))
    return join_dimension(
        active_encounters.join(obs_aggregates, "encounter_id"),
        known_locations,
        "location_id",
    )


def _is_reportable(*encounter_types: int) -> Column:
    return col("is_placed") & col("encounter_type").isin(*encounter_types)


def _aggregate_visits(
    enriched_encounters: DataFrame, encounters: DataFrame, obs: DataFrame
) -> DataFrame:
    """Summarise encounters, weights and doses per child and timestamp in a single aggregation."""
    weights = enriched_encounters.filter(
        col("encounter_type") == EncounterType.GROWTH
    ).select(*_VISIT_KEYS, "weight")
    no_gain_visits = (
        with_previous_weight(weights, obs)
        .filter(col("no_gain") == 1)
        .select(*_VISIT_KEYS, "no_gain")
    )
    # Count BCG regardless of its dose number.
    dose = when(col("vaccine") == "bcg", "bcg_1").otherwise(
        dose_of_number(col("vaccine"), col("dose_number"))
    )
    doses = (
        get_vaccinations(obs, encounters)
        .select("person_id", "date_given", dose_set(dose))
        .toDF(*_VISIT_KEYS, "doses")
    )
    return (
        union_all([enriched_encounters, no_gain_visits, doses])
        .groupBy(*_VISIT_KEYS)
        .agg(
            count_if(
                _is_reportable(EncounterType.BIRTH, EncounterType.VACCINATION)
            ).alias("main_forms"),
            F.max(
                when(_is_reportable(EncounterType.VACCINATION), col("encounter_id"))
            ).alias("vaccination_id"),
            bool_or("has_weight").alias("weighed"),
            F.max("no_gain").alias("no_gain"),
            bit_or("doses").alias("doses"),
        )
    )


def _is_visit_representative() -> Column:
    """Return a predicate that selects the encounters to include in the report.

    All registrations are included. One vaccination per child and timestamp is included if the child has a
    registration at another timestamp. A growth encounter is included only if neither type has a report row for the
    same child and timestamp.
    """
    encounter_type = col("encounter_type")
    timestamp = col("encounter_datetime")
    registered_at_other_time = (col("first_birth_form") != timestamp) | (
        col("last_birth_form") != timestamp
    )
    is_already_reported = col("first_birth_form").isNotNull() & (col("main_forms") > 0)
    return (
        (encounter_type == EncounterType.BIRTH)
        | ((col("encounter_id") == col("vaccination_id")) & registered_at_other_time)
        | ((encounter_type == EncounterType.GROWTH) & ~is_already_reported)
    )


def _children_with_cards(persons: DataFrame) -> DataFrame:
    return persons.filter(is_registered_child() & (size(card_numbers()) > 0)).select(
        col("person_id").alias("patient_id"),
        register_id().alias("zeir_id"),
        "gender",
        "birthdate",
        last_entry(card_numbers())["value"].alias("child_register_card_no"),
    )


def _select_report_columns(df: DataFrame, run_date: date) -> DataFrame:
    age, sex = col("age"), col("sex")
    visit_age_bands = {
        "lt_12_months": age < 12,
        "btwn_12_59_months": age.between(12, 59),
    }
    growth_age_bands = {"0_23_months": age < 24, "24_59_months": age.between(24, 59)}
    growth_indicators = {
        "weighed": col("weighed"),
        "no_weight_gain": col("no_gain") == 1,
    }
    return df.withColumns(
        {"age": age_months("birthdate", lit(run_date)), "sex": normalise_sex("gender")}
    ).select(
        "encounter_id",
        "zeir_id",
        "patient_id",
        "gender",
        "birthdate",
        "location_id",
        "location_name",
        col("encounter_datetime").alias("encounter_date"),
        col("known_provider_id").alias("provider_id"),
        "provider_name",
        "child_register_card_no",
        *[
            flag(in_band & (sex == sex_label)).alias(f"{band}_{sex_label}")
            for band, in_band in visit_age_bands.items()
            for sex_label in ("male", "female")
        ],
        "from_outside_catchment_area",
        *[
            flag(condition & in_band).alias(f"{indicator}_{band}")
            for indicator, condition in growth_indicators.items()
            for band, in_band in growth_age_bands.items()
        ],
        *[
            flag(has_dose(col("doses"), dose) if dose else lit(False)).alias(column)
            for column, dose in DOSE_COLUMNS.items()
        ],
    )


def summarise_by_month(report: DataFrame) -> DataFrame:
    """Aggregate the activity report by location and month."""
    return report.groupBy(
        "location_id", month_start("encounter_date").alias("month")
    ).agg(
        count("*").alias("visits"),
        count_distinct("patient_id").alias("children"),
        *[
            count_if(coalesce(*flags) == 1).alias(name)
            for name, flags in MONTHLY_COUNTS.items()
        ],
    )


@stage_scope()
def activity_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    match_on_date: bool = False,
) -> DataFrame:
    """Publish the facility activity report: child visits with age, sex, growth and dose flags."""
    output_dir = resolve_output_dir(spark, output_dir)
    report = build_activity_report(
        *read_tables(spark, data_dir, *INPUTS), run_date, match_on_date
    )
    published = replace_keyed_table(report, output_dir, TABLE, "encounter_id")
    export_csv(published, output_dir, dated_name(TABLE, run_date))
    return published


def monthly_activity_summary(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate the activity report into the monthly summary that each facility submits."""
    return summarise_by_month(
        build_activity_report(*read_tables(spark, data_dir, *INPUTS), run_date)
    )
