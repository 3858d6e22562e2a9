"""Imputation of weight-for-age z-scores for measurements that the tablet did not score."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, datediff, greatest, least, lit, log, log1p

from carelens.analytics.growth import PLAUSIBLE_Z_SCORE_RANGE
from carelens.clinical.encounters import get_active_encounters, is_concept, latest_obs
from carelens.clinical.weights import is_plausible_weight
from carelens.codes import Concept, EncounterType
from carelens.functions.text import recode, normalise_sex
from carelens.operators.joins import skew_join
from carelens.operators.rows import literal_rows, union_all
from carelens.sources.sinks import replace_table
from carelens.sources.storage import materialize, resolve_output_dir, stage_scope
from carelens.sources.tables import read_tables

DEFAULT_TRAIN_BEFORE = date(2018, 7, 1)

# The maximum age covered by the growth standard.
LAST_STANDARD_AGE_DAYS = 1856
# Added as an extra training example so the fit is defined even if the register has no z-scores yet.
_AVERAGE_NEWBORN = {"weight": 3.3, "age_days": 0, "recorded_z": 0.0}


def extract_weight_measurements(
    obs: DataFrame, encounters: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return `(encounter_id, day, weight, recorded_z, age_days, sex)` for active measurements that can be scored."""
    weight_obs = (
        obs.filter(is_concept(Concept.WEIGHT, Concept.Z_SCORE))
        .groupBy("encounter_id")
        .agg(
            latest_obs(Concept.WEIGHT, "value_numeric").alias("weight"),
            latest_obs(Concept.Z_SCORE, "value_numeric").alias("recorded_z"),
        )
        .filter(is_plausible_weight(col("weight")))
    )
    children = persons.filter(col("birthdate").isNotNull()).select(
        col("person_id").alias("patient_id"),
        "birthdate",
        normalise_sex("gender").alias("sex"),
    )
    measurements = get_active_encounters(encounters, EncounterType.GROWTH).join(
        weight_obs, "encounter_id"
    )
    return skew_join(measurements, children, "patient_id", "inner").select(
        "encounter_id",
        "day",
        "weight",
        "recorded_z",
        datediff("day", "birthdate").alias("age_days"),
        "sex",
    )


def _with_features(measurements: DataFrame) -> DataFrame:
    """Add a `features` vector of polynomial and interaction terms in log weight, log age and sex.

    The z-score is mildly nonlinear in log weight, around a median that varies smoothly with log age for each sex.
    Unknown sex is encoded halfway between male and female.
    """
    log_weight = log("weight")
    log_age = log1p(greatest("age_days", lit(0)) / 30)
    sex = recode(col("sex"), {"male": 1.0, "female": -1.0}, default=0.0)
    terms = [
        log_weight,
        log_weight**2,
        log_weight * log_age,
        log_age,
        log_age**2,
        log_age**3,
        log_age**4,
        sex,
        sex * log_age,
    ]
    return measurements.withColumn("features", array_to_vector(array(*terms)))


def fit_z_score_model(
    measurements: DataFrame, lowest_score: float, highest_score: float
) -> LinearRegressionModel:
    """Fit a single-pass least-squares regression on measurements whose recorded z-score is within the bounds."""
    labelled = measurements.filter(
        col("recorded_z").between(lowest_score, highest_score)
    )
    training_data = union_all(
        [labelled, literal_rows(measurements.sparkSession, [_AVERAGE_NEWBORN])]
    )
    regression = LinearRegression(
        labelCol="recorded_z",
        predictionCol="predicted_z",
        solver="normal",
        regParam=1e-6,
    )
    return regression.fit(_with_features(training_data))


def predict_z_scores(
    model: LinearRegressionModel, measurements: DataFrame
) -> DataFrame:
    return model.transform(_with_features(measurements)).select(
        "encounter_id", "weight", "recorded_z", "predicted_z"
    )


@stage_scope()
def z_score_imputation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = DEFAULT_TRAIN_BEFORE,
    max_age_days: int = LAST_STANDARD_AGE_DAYS,
    lowest_score: float = PLAUSIBLE_Z_SCORE_RANGE[0],
    highest_score: float = PLAUSIBLE_Z_SCORE_RANGE[1],
) -> DataFrame:
    """Train a weight-for-age z-score model on earlier scored measurements, and predict z-scores for all others.

    Predictions are stored in a separate table and column, and never written back to the observations. Age is capped
    at `max_age_days` to avoid extrapolation. Recorded z-scores outside `lowest_score` to `highest_score` are treated
    as data entry errors and excluded from training.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    measurements = extract_weight_measurements(
        *read_tables(spark, data_dir, "obs", "encounters", "persons")
    )
    measurements = materialize(
        measurements.withColumn("age_days", least("age_days", lit(max_age_days)))
    )
    is_training_row = (col("day") < train_before) & col("recorded_z").isNotNull()
    model = fit_z_score_model(
        measurements.filter(is_training_row), lowest_score, highest_score
    )
    model.write().overwrite().save(f"{output_dir}/z_score_model")
    return replace_table(
        predict_z_scores(model, measurements.filter(~is_training_row)),
        output_dir,
        "imputed_z_scores",
    )
