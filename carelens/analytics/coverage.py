"""Coverage indicators: doses administered, cohort coverage, dropout and missed opportunities.

Each child's history is aggregated to one row per day before any window function is applied. This limits a window
partition to a few thousand rows, regardless of how many records the child has.
"""

from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    lit,
    median,
    min_by,
    struct,
    to_date,
    when,
    year,
    zeroifnull,
)

from carelens.clinical.doses import given_doses
from carelens.clinical.encounters import get_active_encounters, exclude_demo_provider
from carelens.clinical.people import get_active_children
from carelens.codes import CARE_ENCOUNTERS, DEFAULT_RUN_DATE
from carelens.dimensions.places import UNKNOWN_LOCATION_ID, get_known_areas
from carelens.functions.dates import month_start, quarter_start
from carelens.functions.doses import dose_set, has_dose
from carelens.operators.joins import join_dimension, skew_join
from carelens.operators.rows import union_all
from carelens.schedule import DOSES, DUE_AGE_DAYS, MINIMUM_INTERVAL_DAYS, SUBSTITUTES
from carelens.sources.tables import read_tables

# Minimum follow-up period before a child is included in an outcome indicator.
FOLLOW_UP_DAYS = 365
FIRST_YEAR_DAYS = (0, 364)

NATIONAL_AREA_ID = 0

# Maps each follow-up dose in the pentavalent series to the preceding dose.
PREVIOUS_PENTA_DOSE = {"penta_2": "penta_1", "penta_3": "penta_2"}


def roll_up_doses(
    obs: DataFrame, encounters: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count doses and children per month at four area levels, deduplicating by child, dose and day in each area."""
    known_areas = get_known_areas(locations).withColumn(
        "known_location", col("location_id")
    )
    doses = join_dimension(
        exclude_demo_provider(given_doses(obs, encounters)), known_areas, "location_id"
    )
    area_id_by_level = {
        "location": col("known_location"),
        "district": col("district_id"),
        "province": col("province_id"),
        "country": lit(NATIONAL_AREA_ID).cast("bigint"),
    }
    level_structs = [
        struct(
            lit(level).alias("level"),
            coalesce(area_id, lit(UNKNOWN_LOCATION_ID)).alias("area_id"),
        )
        for level, area_id in area_id_by_level.items()
    ]
    group_keys = ["level", "area_id", "month", "dose"]
    # Encode each child's days of the month as a bitmask to compute both distinct counts in a single shuffle.
    return (
        doses.select(
            inline(array(*level_structs)),
            month_start("day").alias("month"),
            "dose",
            "patient_id",
            "day",
        )
        .groupBy(*group_keys, "patient_id")
        .agg(bit_or(expr("shiftleft(1L, day(day))")).alias("days"))
        .groupBy(*group_keys)
        .agg(F.sum(bit_count("days")).alias("doses"), count("*").alias("children"))
    )


def _get_eligible_children(persons: DataFrame, run_date: date) -> DataFrame:
    eligible = get_active_children(persons).filter(
        col("birthdate") <= run_date - timedelta(days=FOLLOW_UP_DAYS)
    )
    return eligible.select(col("person_id").alias("patient_id"), "birthdate")


def measure_coverage(
    persons: DataFrame, obs: DataFrame, encounters: DataFrame, run_date: date
) -> DataFrame:
    """Compute coverage and median age per dose and birth quarter, for children aged one or over on the run date."""
    children = _get_eligible_children(persons, run_date).withColumn(
        "cohort", quarter_start("birthdate")
    )
    first_doses = (
        given_doses(obs, encounters)
        .groupBy("patient_id", "dose")
        .agg(F.min("day").alias("day"))
    )
    age_days = datediff("day", "birthdate")
    # The exact median stores one counter per distinct age in days rather than every value.
    dose_stats = (
        first_doses.join(children, "patient_id")
        .groupBy("cohort", "dose")
        .agg(
            count("*").alias("vaccinated"),
            count_if(age_days.between(*FIRST_YEAR_DAYS)).alias("in_first_year"),
            median(age_days).alias("median_age_days"),
        )
    )
    cohort_sizes = children.groupBy("cohort").agg(count("*").alias("children"))
    return (
        cohort_sizes.withColumn("dose", explode(lit(list(DOSES))))
        .join(dose_stats, ["cohort", "dose"], "left")
        .fillna(0, ["vaccinated", "in_first_year"])
        .withColumn("coverage", col("vaccinated") / col("children"))
        .select(
            "cohort",
            "dose",
            "children",
            "vaccinated",
            "in_first_year",
            "coverage",
            "median_age_days",
        )
    )


def measure_full_immunisation(
    persons: DataFrame,
    obs: DataFrame,
    encounters: DataFrame,
    locations: DataFrame,
    run_date: date,
) -> DataFrame:
    """Count fully immunised and zero-dose (no pentavalent) children at age one, per district and birth year.

    Each child is assigned to the district of their earliest active encounter with a non-null location.
    """
    children = _get_eligible_children(persons, run_date)
    first_year_doses = (
        skew_join(given_doses(obs, encounters), children, "patient_id", "inner")
        .filter(datediff("day", "birthdate").between(*FIRST_YEAR_DAYS))
        .groupBy("patient_id")
        .agg(bit_or(dose_set(col("dose"))).alias("doses"))
    )
    first_locations = (
        get_active_encounters(encounters)
        .filter(col("location_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            min_by("location_id", struct("encounter_datetime", "encounter_id")).alias(
                "location_id"
            )
        )
    )
    enriched_children = children.join(first_year_doses, "patient_id", "left").join(
        first_locations, "patient_id", "left"
    )
    dose_mask = zeroifnull("doses")
    required_doses = [
        name for name, due_age in DUE_AGE_DAYS.items() if due_age <= FIRST_YEAR_DAYS[1]
    ]
    is_fully_immunised = reduce(
        and_,
        [
            has_dose(dose_mask, name, *SUBSTITUTES.get(name, ()))
            for name in required_doses
        ],
    )
    return (
        join_dimension(enriched_children, get_known_areas(locations), "location_id")
        .fillna(UNKNOWN_LOCATION_ID, ["district_id"])
        .groupBy("district_id", year("birthdate").alias("birth_year"))
        .agg(
            count("*").alias("children"),
            count_if(is_fully_immunised).alias("fully_immunised"),
            count_if(~has_dose(dose_mask, "penta_1", *PREVIOUS_PENTA_DOSE)).alias(
                "zero_dose"
            ),
        )
        .withColumn("full_coverage", col("fully_immunised") / col("children"))
    )


def get_penta_series_outcomes(
    obs: DataFrame, encounters: DataFrame, run_date: date
) -> DataFrame:
    """Return each child's pentavalent start date, location and outcomes, for series started at least a year ago."""
    is_first_dose = col("dose") == "penta_1"
    daily_doses = (
        given_doses(obs, encounters, "penta", "measles", "mr")
        .groupBy("patient_id", "day")
        .agg(
            bit_or(dose_set(col("dose"))).alias("doses"),
            F.min(
                when(
                    is_first_dose,
                    struct("encounter_datetime", "encounter_id", "location_id"),
                )
            ).alias("start"),
        )
        .withColumn("start", F.min("start").over(Window.partitionBy("patient_id")))
        .withColumn("start_date", to_date("start.encounter_datetime"))
    )

    def received_in_follow_up(*doses: str) -> Column:
        return bool_or(
            has_dose(col("doses"), *doses)
            & datediff("day", "start_date").between(0, FOLLOW_UP_DAYS)
        )

    return (
        daily_doses.filter(
            col("start_date") <= run_date - timedelta(days=FOLLOW_UP_DAYS)
        )
        .groupBy(
            "patient_id", "start_date", col("start.location_id").alias("location_id")
        )
        .agg(
            received_in_follow_up("penta_3").alias("reached_penta_3"),
            received_in_follow_up("measles_1", "mr_1").alias("reached_measles"),
        )
    )


def measure_dropout(obs: DataFrame, encounters: DataFrame, run_date: date) -> DataFrame:
    """Compute dropout rates from penta 1 to penta 3 and to measles, by location and year of the first dose."""
    return (
        get_penta_series_outcomes(obs, encounters, run_date)
        .fillna(UNKNOWN_LOCATION_ID, ["location_id"])
        .groupBy("location_id", year("start_date").alias("start_year"))
        .agg(
            count("*").alias("started"),
            count_if("reached_penta_3").alias("reached_penta_3"),
            count_if("reached_measles").alias("reached_measles"),
        )
        .withColumn("penta_dropout", 1 - col("reached_penta_3") / col("started"))
        .withColumn("measles_dropout", 1 - col("reached_measles") / col("started"))
    )


def count_missed_opportunities(obs: DataFrame, encounters: DataFrame) -> DataFrame:
    """Count visits where a follow-up pentavalent dose was due and those where it was missed, per month and dose."""
    visits = get_active_encounters(encounters, *CARE_ENCOUNTERS).select(
        "patient_id", "day", lit(0).alias("doses")
    )
    penta_doses = given_doses(obs, encounters, "penta").select(
        "patient_id", "day", dose_set(col("dose")).alias("doses")
    )
    daily_doses = (
        union_all([visits, penta_doses])
        .groupBy("patient_id", "day")
        .agg(bit_or("doses").alias("doses"))
    )

    patient_window = Window.partitionBy("patient_id")
    first_dose_dates = {
        dose: F.min(when(has_dose(col("doses"), dose), col("day"))).over(patient_window)
        for dose in ("penta_1", *PREVIOUS_PENTA_DOSE)
    }

    def build_opportunity(dose: str, previous_dose: str) -> Column:
        is_pending = col(dose).isNull() | (col(dose) >= col("day"))
        is_due = is_pending & (datediff("day", previous_dose) >= MINIMUM_INTERVAL_DAYS)
        return when(
            is_due,
            struct(
                lit(dose).alias("dose"), has_dose(col("doses"), dose).alias("taken")
            ),
        )

    opportunities = [
        build_opportunity(dose, previous_dose)
        for dose, previous_dose in PREVIOUS_PENTA_DOSE.items()
    ]
    is_missed = ~col("taken")
    return (
        daily_doses.withColumns(first_dose_dates)
        .select("patient_id", "day", inline(array_compact(array(*opportunities))))
        .groupBy(month_start("day").alias("month"), "dose")
        .agg(
            count("*").alias("opportunities"),
            count_if(is_missed).alias("missed"),
            count_distinct(when(is_missed, col("patient_id"))).alias("children_missed"),
        )
    )


def monthly_dose_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count doses and children per month for each location, district, province and the whole country."""
    return roll_up_doses(
        *read_tables(spark, data_dir, "obs", "encounters", "locations")
    )


def cohort_coverage(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Measure the coverage and timeliness of each dose by birth cohort."""
    return measure_coverage(
        *read_tables(spark, data_dir, "persons", "obs", "encounters"), run_date
    )


def full_immunisation_by_district(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count fully immunised and zero-dose children as of their first birthday, per district."""
    tables = read_tables(spark, data_dir, "persons", "obs", "encounters", "locations")
    return measure_full_immunisation(*tables, run_date)


def dose_dropout_by_location(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Measure dropout from the first pentavalent dose to the third and to measles vaccination, per location."""
    return measure_dropout(*read_tables(spark, data_dir, "obs", "encounters"), run_date)


def missed_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits at which a child was due the next pentavalent dose but did not receive it."""
    return count_missed_opportunities(
        *read_tables(spark, data_dir, "obs", "encounters")
    )
