"""Dropout risk prediction for children who start the pentavalent series."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    sqrt,
    to_date,
    when,
)

from carelens.clinical.doses import given_doses
from carelens.clinical.encounters import is_concept, latest_obs
from carelens.codes import DEFAULT_RUN_DATE, Concept
from carelens.functions.doses import dose_set, has_dose
from carelens.functions.text import normalise_sex
from carelens.operators.joins import skew_join
from carelens.operators.rows import literal_rows, union_all
from carelens.schedule import DUE_AGE_DAYS
from carelens.sources.storage import materialize, resolve_output_dir
from carelens.sources.tables import read_tables

# A child has dropped out unless the third dose follows the first within this many days.
COMPLETION_DAYS = 180

# The six-month gap prevents leakage: every training label is final before the first scored child starts the series.
DEFAULT_TRAIN_BEFORE = date(2017, 7, 1)
DEFAULT_SCORE_FROM = date(2018, 1, 1)

NUMERIC_FEATURES = ["lateness"]
CATEGORICAL_FEATURES = ["birthplace", "outside_catchment", "hiv_exposure", "sex"]

# Precision of the normal prior on each coefficient (L2 regularisation). The penalty is the same for every category,
# so a rare category's coefficient stays near zero unless enough examples support it.
_PRIOR_PRECISION = 10.0
_HASH_BUCKETS = 1 << 12


def build_dropout_features(
    obs: DataFrame, encounters: DataFrame, persons: DataFrame, max_days_late: int
) -> DataFrame:
    """Return one row per child who started the series: `start_date`, `dropped_out` and features as of that date."""
    first_dose_date = F.min(when(has_dose(col("doses"), "penta_1"), col("day")))
    daily_doses = (
        given_doses(obs, encounters, "penta")
        .groupBy(col("patient_id").alias("person_id"), "day")
        .agg(bit_or(dose_set(col("dose"))).alias("doses"))
        .withColumn("start_date", first_dose_date.over(Window.partitionBy("person_id")))
    )
    completes_series = has_dose(col("doses"), "penta_3") & datediff(
        "day", "start_date"
    ).between(0, COMPLETION_DAYS)
    cohort = materialize(
        daily_doses.filter(col("start_date").isNotNull())
        .groupBy("person_id", "start_date")
        .agg((~bool_or(completes_series)).alias("dropped_out"))
    )

    feature_obs = obs.filter(
        is_concept(
            Concept.PLACE_OF_BIRTH, Concept.OUTSIDE_CATCHMENT, Concept.HIV_EXPOSURE
        )
    )
    baseline_features = (
        skew_join(
            feature_obs, cohort.select("person_id", "start_date"), "person_id", "inner"
        )
        .filter(to_date("obs_datetime") <= col("start_date"))
        .groupBy("person_id")
        .agg(
            latest_obs(Concept.PLACE_OF_BIRTH, "value_coded").alias("birthplace"),
            latest_obs(Concept.OUTSIDE_CATCHMENT, "value_boolean").alias(
                "outside_catchment"
            ),
            latest_obs(Concept.HIV_EXPOSURE, "value_coded").alias("hiv_exposure"),
        )
    )
    days_late = datediff("start_date", "birthdate") - DUE_AGE_DAYS["penta_1"]
    return (
        cohort.join(baseline_features, "person_id", "left")
        .join(
            persons.select(
                "person_id", "birthdate", normalise_sex("gender").alias("sex")
            ),
            "person_id",
            "left",
        )
        .select(
            col("person_id").alias("patient_id"),
            "start_date",
            "dropped_out",
            sqrt(least(greatest(days_late, lit(0)), lit(max_days_late))).alias(
                "lateness"
            ),
            *[
                coalesce(col(name).cast("string"), lit("unknown")).alias(name)
                for name in CATEGORICAL_FEATURES
            ],
        )
    )


def fit_dropout_model(cohort: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the cohort's features and dropout labels."""
    # Add one featureless example per class (Laplace smoothing) so the fit is defined even if a class is missing.
    pseudo_examples = literal_rows(
        cohort.sparkSession, [{"dropped_out": False}, {"dropped_out": True}]
    )
    training_data = union_all([cohort, pseudo_examples]).withColumn(
        "label", col("dropped_out").cast("double")
    )
    hasher = FeatureHasher(
        inputCols=NUMERIC_FEATURES + CATEGORICAL_FEATURES,
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    regression = LogisticRegression(
        regParam=_PRIOR_PRECISION / training_data.count(),
        standardization=False,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(training_data)


def score_dropout(model: PipelineModel, cohort: DataFrame, run_date: date) -> DataFrame:
    """Predict each child's dropout `risk`. `dropped_out` is null until their completion window has ended."""
    is_outcome_final = date_add("start_date", COMPLETION_DAYS) < run_date
    return model.transform(cohort).select(
        "patient_id",
        "start_date",
        when(is_outcome_final, col("dropped_out")).alias("dropped_out"),
        vector_to_array(col("probability"))[1].alias("risk"),
    )


def dropout_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    train_before: date = DEFAULT_TRAIN_BEFORE,
    score_from: date = DEFAULT_SCORE_FROM,
    max_days_late: int = COMPLETION_DAYS,
) -> DataFrame:
    """Train a pentavalent dropout model on an earlier cohort, and score the recent cohort for defaulter tracing.

    First-dose delay is capped at `max_days_late` to limit the effect of mistyped birth years.
    """
    tables = read_tables(spark, data_dir, "obs", "encounters", "persons")
    cohort = materialize(build_dropout_features(*tables, max_days_late))
    model_path = f"{resolve_output_dir(spark, output_dir)}/dropout_model"
    fit_dropout_model(
        cohort.filter(col("start_date") < train_before)
    ).write().overwrite().save(model_path)
    return score_dropout(
        PipelineModel.load(model_path),
        cohort.filter(col("start_date") >= score_from),
        run_date,
    )
