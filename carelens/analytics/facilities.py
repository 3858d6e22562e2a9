"""Facility indicators: cross-facility visits, reporting timeliness and location hierarchy rollups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    last_day,
    lit,
    median,
    min_by,
    row_number,
    struct,
    to_date,
    when,
)

from carelens.clinical.encounters import get_active_encounters
from carelens.codes import (
    CARE_ENCOUNTERS,
    DEFAULT_RUN_DATE,
    REGISTER_START,
    EncounterType,
    LocationTag,
)
from carelens.dimensions.places import (
    FACILITY_FIRST,
    has_tag,
    build_location_closure,
    get_reporting_facilities,
)
from carelens.functions.dates import month_start, month_sequence
from carelens.operators.joins import join_dimension, skew_join
from carelens.sources.tables import read_tables

# Records are due within this many days after month end.
REPORTING_GRACE_DAYS = 7


def count_cross_facility_visits(
    encounters: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count visits outside a child's home facility, per facility pair. Zones roll up to their parent facility."""
    facility_id = coalesce(
        when(FACILITY_FIRST.is_zone(), col("parent_location")), "location_id"
    )
    facilities = locations.select("location_id", facility_id.alias("facility"))
    facility_encounters = join_dimension(
        get_active_encounters(encounters), facilities, "location_id", "inner"
    )
    home_facilities = (
        facility_encounters.filter(col("encounter_type") == EncounterType.BIRTH)
        .groupBy("patient_id")
        .agg(
            min_by("facility", struct("encounter_datetime", "encounter_id")).alias(
                "home_facility"
            )
        )
    )
    visit_counts = (
        facility_encounters.filter(col("encounter_type").isin(*CARE_ENCOUNTERS))
        .groupBy("patient_id", col("facility").alias("service_facility"))
        .agg(count_distinct("day").alias("visits"))
    )
    home_window = Window.partitionBy("home_facility")
    return (
        skew_join(visit_counts, home_facilities, "patient_id", "inner")
        .groupBy("home_facility", "service_facility")
        .agg(F.sum("visits").alias("visits"), count("*").alias("children"))
        .withColumn("share", col("visits") / F.sum("visits").over(home_window))
        .filter(col("home_facility") != col("service_facility"))
        .withColumn(
            "destination_rank",
            row_number().over(home_window.orderBy(desc("visits"), "service_facility")),
        )
    )


def measure_timeliness(
    encounters: DataFrame, locations: DataFrame, start_date: date, run_date: date
) -> DataFrame:
    """Compute encounter counts and reporting delays per facility and month, including months with no encounters."""
    created_date = to_date("date_created")
    delay_days = datediff(created_date, "day")
    # The exact median stores one counter per distinct delay in days rather than every value.
    monthly_stats = (
        join_dimension(
            get_active_encounters(encounters),
            get_reporting_facilities(locations),
            "location_id",
            "inner",
        )
        .groupBy(
            col("facility_id").alias("location_id"), month_start("day").alias("month")
        )
        .agg(
            count("*").alias("encounters"),
            count_if(
                datediff(created_date, last_day("day")) <= REPORTING_GRACE_DAYS
            ).alias("on_time"),
            median(delay_days).alias("median_delay_days"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
    facility_months = locations.filter(has_tag(LocationTag.FACILITY)).select(
        "location_id",
        explode(month_sequence(lit(start_date), lit(run_date))).alias("month"),
    )
    return facility_months.join(monthly_stats, ["location_id", "month"], "left").fillna(
        0, ["encounters", "on_time"]
    )


def aggregate_location_subtrees(
    encounters: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count locations, active encounters and distinct patients in each location's subtree, including its root."""
    location_closure = build_location_closure(locations)
    encounter_counts = (
        get_active_encounters(encounters).groupBy("location_id", "patient_id").count()
    )
    totals = (
        join_dimension(encounter_counts, location_closure, "location_id", "inner")
        .groupBy("ancestor_id")
        .agg(
            F.sum(when(col("distance") == 0, col("count"))).alias("own_encounters"),
            F.sum("count").alias("encounters"),
            count_distinct("patient_id").alias("patients"),
        )
    )
    subtree_sizes = location_closure.groupBy("ancestor_id").agg(
        count("*").alias("places")
    )
    return (
        subtree_sizes.join(totals, "ancestor_id", "left")
        .fillna(0)
        .withColumnRenamed("ancestor_id", "location_id")
    )


def out_of_area_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count children's visits to facilities other than the one that registered them."""
    return count_cross_facility_visits(
        *read_tables(spark, data_dir, "encounters", "locations")
    )


def reporting_timeliness(
    spark: SparkSession,
    data_dir: str,
    start_date: date = REGISTER_START,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Measure reporting completeness and timeliness per facility and month."""
    return measure_timeliness(
        *read_tables(spark, data_dir, "encounters", "locations"), start_date, run_date
    )


def location_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters and distinct patients for each location, including all of its descendants."""
    return aggregate_location_subtrees(
        *read_tables(spark, data_dir, "encounters", "locations")
    )
