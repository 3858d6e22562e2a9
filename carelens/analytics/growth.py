"""Growth indicators: underweight prevalence, growth faltering and population weight percentiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
)

from carelens.clinical.encounters import get_active_encounters, is_concept
from carelens.clinical.weights import get_plausible_weights
from carelens.codes import Concept
from carelens.dimensions.places import UNKNOWN_LOCATION_ID, get_known_areas
from carelens.functions.dates import age_months, quarter_start
from carelens.functions.text import normalise_sex
from carelens.operators.joins import join_dimension, skew_join
from carelens.operators.rows import latest_per_key
from carelens.sources.tables import read_tables

# World Health Organization cut-offs for plausible and underweight weight-for-age z-scores.
PLAUSIBLE_Z_SCORE_RANGE = (-6, 5)
UNDERWEIGHT_THRESHOLD = -2
SEVERE_UNDERWEIGHT_THRESHOLD = -3

MIN_FALTERING_WEIGHINGS = 2

CHART_PERCENTILES = (3, 15, 50, 85, 97)
CHART_AGE_RANGE_MONTHS = (0, 59)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def measure_underweight(
    obs: DataFrame, encounters: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute underweight prevalence by district and quarter from each child's latest plausible z-score per quarter."""
    z_scores = obs.filter(
        is_concept(Concept.Z_SCORE)
        & col("value_numeric").between(*PLAUSIBLE_Z_SCORE_RANGE)
    ).select("encounter_id", "obs_id", col("value_numeric").alias("z_score"))
    visits = get_active_encounters(encounters).select(
        "encounter_id", "patient_id", "encounter_datetime", "location_id"
    )
    visit_scores = skew_join(z_scores, visits, "encounter_id", "inner").withColumn(
        "quarter", quarter_start("encounter_datetime")
    )
    latest_scores = latest_per_key(
        visit_scores.drop("encounter_id"),
        ["patient_id", "quarter"],
        ["encounter_datetime", "obs_id"],
    )
    return (
        join_dimension(latest_scores, get_known_areas(locations), "location_id")
        .fillna(UNKNOWN_LOCATION_ID, ["district_id"])
        .groupBy("district_id", "quarter")
        .agg(
            count("*").alias("children"),
            count_if(col("z_score") < UNDERWEIGHT_THRESHOLD).alias("underweight"),
            count_if(col("z_score") < SEVERE_UNDERWEIGHT_THRESHOLD).alias(
                "severely_underweight"
            ),
        )
        .withColumn("prevalence", col("underweight") / col("children"))
    )


def find_faltering_episodes(obs: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return one row per faltering episode: a run of consecutive weighing days on which a child gained no weight."""
    visits = get_active_encounters(encounters).select(
        "encounter_id", "patient_id", "day"
    )
    # Aggregate to one row per child and day, so window partitions stay small however many records a child has.
    daily_weights = (
        skew_join(get_plausible_weights(obs), visits, "encounter_id", "inner")
        .groupBy("patient_id", "day")
        .agg(max_by("weight", "obs_id").alias("weight"))
    )
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    is_faltering = coalesce(col("weight") <= col("weight_before"), lit(False))
    return (
        daily_weights.withColumns(
            {
                "weight_before": lag("weight").over(patient_window),
                "next_day": lead("day").over(patient_window),
            }
        )
        .withColumn("gains_so_far", count_if(~is_faltering).over(patient_window))
        .filter(is_faltering)
        .groupBy("patient_id", "gains_so_far")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            count("*").alias("weighings"),
            min_by("weight_before", "day").alias("weight_before"),
            max_by("weight", "day").alias("end_weight"),
            bool_or(col("next_day").isNull()).alias("ongoing"),
        )
        .filter(col("weighings") >= MIN_FALTERING_WEIGHINGS)
        .drop("gains_so_far")
    )


def compute_weight_percentiles(obs: DataFrame, persons: DataFrame) -> DataFrame:
    """Compute approximate weight percentiles by sex and age in months, using mergeable sketches of bounded size."""
    children = persons.select(
        "person_id", "birthdate", normalise_sex("gender").alias("sex")
    ).dropna()
    quantiles = [percentile / 100 for percentile in CHART_PERCENTILES]
    return (
        skew_join(get_plausible_weights(obs), children, "person_id", "inner")
        .withColumn("age_months", age_months("birthdate", "obs_datetime"))
        .filter(col("age_months").between(*CHART_AGE_RANGE_MONTHS))
        .groupBy("sex", "age_months")
        .agg(
            count("*").alias("weighings"),
            percentile_approx("weight", quantiles, PERCENTILE_ACCURACY).alias("curve"),
        )
        .select(
            "*",
            *[
                col("curve")[i].alias(f"p{percentile:02d}")
                for i, percentile in enumerate(CHART_PERCENTILES)
            ],
        )
        .drop("curve")
    )


def underweight_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the share of underweight children per district and quarter."""
    return measure_underweight(
        *read_tables(spark, data_dir, "obs", "encounters", "locations")
    )


def growth_faltering_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a child failed to gain weight at two or more consecutive weighings."""
    return find_faltering_episodes(*read_tables(spark, data_dir, "obs", "encounters"))


def approx_weight_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weight percentiles by sex and age in months for a population growth chart."""
    return compute_weight_percentiles(*read_tables(spark, data_dir, "obs", "persons"))
