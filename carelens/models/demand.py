"""Monthly vaccine demand forecasts per provider.

Demand is intermittent (most accounts issue nothing in most months), so the forecast is a constant rate: a blend of the
account's own exponentially weighted demand and its provider's total demand split by national vaccine proportions. The
half-life and blend weight are tuned by backtesting on the most recent months before the forecast.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    col,
    explode,
    greatest,
    inline,
    lit,
    months_between,
    struct,
    try_divide,
    zeroifnull,
)

from carelens.analytics.stock import ACCOUNT_KEYS, get_stock_issues
from carelens.functions.dates import month_start, month_sequence
from carelens.sources.storage import materialize
from carelens.sources.tables import read_table

DEFAULT_FIRST_MONTH = date(2019, 1, 1)
DEFAULT_MONTHS = 6


@dataclass(frozen=True)
class SmoothingParams:
    half_life_months: int
    own_share: float


SMOOTHING_GRID = [
    SmoothingParams(half_life, own_share)
    for half_life in (3, 6, 12, 24)
    for own_share in (0.0, 0.5, 1.0)
]
FALLBACK_SMOOTHING = SmoothingParams(12, 0.5)

_PARAM_COLUMNS = ["half_life_months", "own_share"]


def monthly_demand(stock_moves: DataFrame) -> DataFrame:
    """Sum the doses issued per account and month. Months with no stock issues are omitted."""
    return (
        get_stock_issues(stock_moves)
        .groupBy(*ACCOUNT_KEYS, month_start("day").alias("month"))
        .agg(F.sum("issued").alias("demand"))
    )


def demand_rates(
    demand: DataFrame, first_month: Column, param_grid: Sequence[SmoothingParams]
) -> DataFrame:
    """Compute the monthly `forecast` per account and parameter set, using only demand before `first_month`."""
    param_structs = [
        struct(*[lit(value).alias(name) for name, value in asdict(params).items()])
        for params in param_grid
    ]
    months_ago = months_between(first_month, "month")
    decay = F.pow(0.5, 1 / col("half_life_months"))
    weight = F.pow(decay, months_ago - 1)
    provider_window = Window.partitionBy("provider", *_PARAM_COLUMNS)
    # A provider's history starts at their first issue of any vaccine; later months without issues count as zero demand.
    total_weight = (1 - F.pow(decay, F.max("months_known").over(provider_window))) / (
        1 - decay
    )
    rates = (
        demand.filter(col("month") < first_month)
        .select("*", inline(array(*param_structs)))
        .groupBy(*ACCOUNT_KEYS, *_PARAM_COLUMNS)
        .agg(
            F.sum(col("demand") * weight).alias("weighted"),
            F.max(months_ago).alias("months_known"),
        )
        .withColumn("own_rate", greatest(col("weighted") / total_weight, lit(0.0)))
        .withColumn("provider_rate", F.sum("own_rate").over(provider_window))
    )
    # One row per vaccine type and parameter set.
    national_proportions = (
        rates.groupBy("vaccine_type_id", *_PARAM_COLUMNS)
        .agg(F.sum("own_rate").alias("rate"))
        .withColumn(
            "proportion",
            zeroifnull(
                try_divide(
                    "rate", F.sum("rate").over(Window.partitionBy(*_PARAM_COLUMNS))
                )
            ),
        )
    )
    pooled_rate = col("provider_rate") * col("proportion")
    forecast = col("own_share") * col("own_rate") + (1 - col("own_share")) * pooled_rate
    return rates.join(
        broadcast(national_proportions), ["vaccine_type_id", *_PARAM_COLUMNS]
    ).select(*ACCOUNT_KEYS, *_PARAM_COLUMNS, F.round(forecast, 6).alias("forecast"))


def choose_smoothing(
    demand: DataFrame, first_month: date, months: int
) -> SmoothingParams:
    """Return the parameters with the lowest squared error in a backtest on the `months` months before `first_month`."""
    backtest_start = add_months(lit(first_month), -months)
    actuals = (
        demand.filter((col("month") >= backtest_start) & (col("month") < first_month))
        .groupBy(*ACCOUNT_KEYS)
        .agg((F.sum("demand") / months).alias("mean_demand"))
    )
    best = (
        demand_rates(demand, backtest_start, SMOOTHING_GRID)
        .join(actuals, ACCOUNT_KEYS, "left")
        .groupBy(*_PARAM_COLUMNS)
        .agg(
            F.sum((col("forecast") - zeroifnull("mean_demand")) ** 2)
            .cast("float")
            .alias("error")
        )
        .orderBy("error", *_PARAM_COLUMNS)
        .first()
    )
    return (
        SmoothingParams(best.half_life_months, best.own_share)
        if best
        else FALLBACK_SMOOTHING
    )


def forecast_demand(
    stock_moves: DataFrame, first_month: date, months: int
) -> DataFrame:
    """Return `forecast` and `actual` demand for `months` months from `first_month`, per account with prior issues."""
    first_month = first_month.replace(day=1)
    demand = materialize(monthly_demand(stock_moves))
    start = lit(first_month)
    return (
        demand_rates(demand, start, [choose_smoothing(demand, first_month, months)])
        .withColumn(
            "month", explode(month_sequence(start, add_months(start, months - 1)))
        )
        .join(demand, [*ACCOUNT_KEYS, "month"], "left")
        .select(
            *ACCOUNT_KEYS, "month", zeroifnull("demand").alias("actual"), "forecast"
        )
    )


def vaccine_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: date = DEFAULT_FIRST_MONTH,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """Forecast each provider's monthly demand for each vaccine from past stock issues."""
    return forecast_demand(
        read_table(spark, data_dir, "stock_moves"), first_month, months
    )
