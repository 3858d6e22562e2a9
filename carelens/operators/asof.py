"""As-of (point-in-time) join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, to_date

from carelens.operators.joins import skew_join
from carelens.operators.rows import union_all
from carelens.sources.storage import materialize


def asof_join_max(
    df: DataFrame, history: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Add to each row of `df` the maximum `value` among history rows with the same key and a strictly earlier `time`.

    Both inputs must have the columns `key` and `time`. To use a different ordering, pass a struct column whose first
    field is the sort key.

    To avoid a range join and keep a key's full history out of any single task, one window computes the running maximum
    within each day, and another computes it across days using one row per day.
    """
    timeline = materialize(
        union_all([history.select(key, time, value), df.select(key, time)])
        .dropna(subset=[key, time])
        .groupBy(key, time)
        .agg(F.max(value).alias(value))
        .withColumn("_day", to_date(time))
    )
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_days_max = (
        timeline.groupBy(key, "_day")
        .agg(F.max(value).alias(value))
        .withColumn(value, F.max(value).over(prior_days_window))
    )
    # Rows from `prior_days_max` have a null time, so they sort first and seed each day's running maximum.
    intraday_window = (
        Window.partitionBy(key, "_day")
        .orderBy(asc_nulls_first(time))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_max = union_all([timeline, prior_days_max]).select(
        key, time, F.max(value).over(intraday_window).alias(value)
    )
    return skew_join(df, running_max.dropna(subset=[time, value]), [key, time])
