"""Facility segmentation by workload and performance indicators, used to target supervision."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    datediff,
    lit,
    log1p,
    try_divide,
    zeroifnull,
)

from carelens.analytics.coverage import get_penta_series_outcomes
from carelens.analytics.facilities import measure_timeliness
from carelens.analytics.stock import ACCOUNT_KEYS, distinct_movements, find_stockouts
from carelens.codes import DEFAULT_RUN_DATE, REGISTER_START
from carelens.dimensions.places import ZONE_FIRST, get_reporting_facilities
from carelens.dimensions.staff import get_workers_by_username
from carelens.functions.text import recode
from carelens.operators.joins import join_dimension
from carelens.operators.rows import union_all
from carelens.sources.sinks import replace_table
from carelens.sources.storage import materialize, resolve_output_dir, stage_scope
from carelens.sources.tables import read_tables

INPUTS = ("encounters", "obs", "stock_moves", "staff", "locations")
DEFAULT_SEGMENTS = 4

# Each rate's numerator column, denominator column and pseudo-count. The pseudo-count shrinks every facility's rate
# towards the national rate, so that a single case at a tiny facility does not rank it worst in the country.
RATES = {
    "dropout_rate": ("dropouts", "starters", 10),
    "late_share": ("late_encounters", "encounters", 20),
    "stockout_share": ("stockout_days", "stock_days", 365),
}

# A segment is labelled with its worst rate if that is at least this many standard deviations above the mean.
_CONCERN_THRESHOLD = 0.5


def profile_facilities(
    encounters: DataFrame,
    obs: DataFrame,
    stock_moves: DataFrame,
    staff: DataFrame,
    locations: DataFrame,
    run_date: date,
) -> DataFrame:
    """Aggregate the numerators and denominators of `RATES` per facility. Zones roll up to their facility."""
    facilities = get_reporting_facilities(locations)
    timeliness = measure_timeliness(
        encounters, locations, REGISTER_START, run_date
    ).select(
        "location_id",
        "encounters",
        (col("encounters") - col("on_time")).alias("late_encounters"),
    )
    series_outcomes = get_penta_series_outcomes(obs, encounters, run_date).select(
        "location_id",
        lit(1).alias("starters"),
        (~col("reached_penta_3")).cast("int").alias("dropouts"),
    )
    stock_days = (
        distinct_movements(stock_moves)
        .filter(col("day") <= run_date)
        .groupBy(*ACCOUNT_KEYS)
        .agg((datediff(lit(run_date), F.min("day")) + 1).alias("stock_days"))
    )
    stockouts = find_stockouts(stock_moves, run_date).select(
        "provider", col("days").alias("stockout_days")
    )
    provider_locations = get_workers_by_username(staff).select(
        col("login").alias("provider"),
        array_min("team_location_ids").alias("location_id"),
    )
    stock = join_dimension(
        union_all([stock_days, stockouts]), provider_locations, "provider", "inner"
    )

    count_columns = dict.fromkeys(
        column
        for numerator, denominator, _ in RATES.values()
        for column in (numerator, denominator)
    )
    totals = (
        join_dimension(
            union_all([timeliness, series_outcomes, stock]),
            facilities,
            "location_id",
            "inner",
        )
        .groupBy(col("facility_id").alias("location_id"))
        .agg(*[zeroifnull(F.sum(column)).alias(column) for column in count_columns])
    )
    facility_names = locations.select(
        "location_id", ZONE_FIRST.display_name("name").alias("facility_name")
    )
    return join_dimension(totals, facility_names, "location_id")


def segment_facilities(
    profiles: DataFrame, segments: int = DEFAULT_SEGMENTS
) -> DataFrame:
    """Cluster the profiles with k-means. Segment 1 performs worst; `main_concern` names each segment's worst rate."""
    national_rates = profiles.agg(
        *[
            zeroifnull(try_divide(F.sum(numerator), F.sum(denominator)))
            for numerator, denominator, _ in RATES.values()
        ]
    ).first()
    smoothed_rates = {
        name: (col(numerator) + pseudo_count * national_rate)
        / (col(denominator) + pseudo_count)
        for (name, (numerator, denominator, pseudo_count)), national_rate in zip(
            RATES.items(), national_rates
        )
    }
    # Initial centroids are sampled per partition, so fix the partitioning and row order for reproducible segments.
    features = (
        profiles.withColumns(smoothed_rates | {"volume": log1p("encounters")})
        .repartition(4, "location_id")
        .sortWithinPartitions("location_id")
    )
    columns = ["location_id", "facility_name", "encounters", *RATES]
    if features.isEmpty():
        return features.select(
            *columns, lit(1).alias("segment"), lit("none").alias("main_concern")
        )

    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=[*RATES, "volume"], outputCol="profile"),
            StandardScaler(inputCol="profile", outputCol="features", withMean=True),
            KMeans(k=segments, seed=0, predictionCol="cluster"),
        ]
    ).fit(features)
    cluster_scores = {
        cluster: dict(zip(RATES, centroid))
        for cluster, centroid in enumerate(model.stages[-1].clusterCenters())
    }
    ranked_clusters = sorted(
        cluster_scores, key=lambda cluster: -sum(cluster_scores[cluster].values())
    )
    segment_by_cluster = {
        cluster: rank for rank, cluster in enumerate(ranked_clusters, start=1)
    }
    concern_by_cluster = {
        cluster: (
            max(scores, key=scores.get)
            if max(scores.values()) >= _CONCERN_THRESHOLD
            else "none"
        )
        for cluster, scores in cluster_scores.items()
    }
    return model.transform(features).select(
        *columns,
        recode(col("cluster"), segment_by_cluster).alias("segment"),
        recode(col("cluster"), concern_by_cluster).alias("main_concern"),
    )


@stage_scope()
def facility_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    segments: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Cluster facilities by volume, dropout, lateness and stockouts, to target supervision."""
    profiles = materialize(
        profile_facilities(*read_tables(spark, data_dir, *INPUTS), run_date)
    )
    return replace_table(
        segment_facilities(profiles, segments),
        resolve_output_dir(spark, output_dir),
        "facility_segments",
    )
