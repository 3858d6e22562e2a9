"""Stock indicators: ledgers, stockouts and wastage.

An account is one provider's stock of one vaccine. Running balances are computed over an account's monthly or daily
totals rather than individual movements, so window partition size is bounded by the date range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    lit,
    lower,
    struct,
    to_date,
    when,
    year,
)

from carelens.codes import DEFAULT_RUN_DATE
from carelens.documents.answers import get_vaccination_forms
from carelens.documents.parsing import read_documents
from carelens.functions.dates import local_time, month_start, month_sequence
from carelens.functions.doses import count_doses
from carelens.operators.rows import union_all
from carelens.schedule import DOSES, STOCK_TYPE_NAMES
from carelens.sources.tables import read_table

ACCOUNT_KEYS = ["provider", "vaccine_type_id"]

RECEIVED = "received"
ISSUED = "issued"


def filter_valid_movements(stock_moves: DataFrame) -> DataFrame:
    """Keep movements with a valid account, a quantity and a timestamp, and select the deduplication columns."""
    is_complete = (
        col("providerid").isNotNull()
        & col("value").isNotNull()
        & col("date_created").isNotNull()
    )
    return stock_moves.filter(
        is_complete & col("vaccine_type_id").isin(*STOCK_TYPE_NAMES)
    ).select(
        lower("providerid").alias("provider"),
        "vaccine_type_id",
        "transaction_type",
        "to_from",
        "value",
        "date_created",
    )


def distinct_movements(stock_moves: DataFrame) -> DataFrame:
    """Deduplicate valid movements, ignoring their ids, and add the local date as `day`."""
    return (
        filter_valid_movements(stock_moves)
        .distinct()
        .withColumn("day", to_date(local_time(col("date_created"))))
    )


def get_stock_issues(stock_moves: DataFrame) -> DataFrame:
    """Return deduplicated stock issues, with the dose quantity as a positive number in `issued`."""
    movements = distinct_movements(stock_moves).filter(
        col("transaction_type") == ISSUED
    )
    return movements.select(
        *ACCOUNT_KEYS, "day", (-col("value").cast("bigint")).alias("issued")
    )


def _total(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))


def build_ledger(stock_moves: DataFrame, run_date: date) -> DataFrame:
    """Build each account's monthly ledger from its first movement to the run date, including inactive months."""
    transaction_type = col("transaction_type")
    value = col("value")
    aggregates = {
        "received": _total(when(transaction_type == RECEIVED, value)),
        "issued": -_total(when(transaction_type == ISSUED, value)),
        "adjusted": _total(
            when(
                transaction_type.isNull() | ~transaction_type.isin(RECEIVED, ISSUED),
                value,
            )
        ),
    }
    monthly_totals = (
        distinct_movements(stock_moves)
        .groupBy(*ACCOUNT_KEYS, month_start("day").alias("busy_month"))
        .agg(*[total.alias(name) for name, total in aggregates.items()])
        .filter(col("busy_month") <= run_date)
    )
    # Forward-fill each closing balance into the following months that have no movements.
    account_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy("busy_month")
    net_change = col("received") - col("issued") + col("adjusted")
    fill_end_date = coalesce(
        date_sub(lead("busy_month").over(account_window), 1), lit(run_date)
    )
    ledger = (
        monthly_totals.withColumns(
            {
                "closing": F.sum(net_change).over(account_window),
                "last_covered": fill_end_date,
            }
        )
        .withColumn(
            "month", explode(month_sequence(col("busy_month"), col("last_covered")))
        )
        .withColumns(
            {
                name: when(col("month") == col("busy_month"), col(name)).otherwise(0)
                for name in aggregates
            }
        )
    )
    return ledger.select(
        *ACCOUNT_KEYS,
        "month",
        (col("closing") - net_change).alias("opening"),
        *aggregates,
        "closing"
    )


def find_stockouts(stock_moves: DataFrame, run_date: date) -> DataFrame:
    """Return one row per account and run of days with a closing balance of zero or less, up to the run date."""
    account_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy("day")
    balances = (
        distinct_movements(stock_moves)
        .filter(col("day") <= run_date)
        .groupBy(*ACCOUNT_KEYS, "day")
        .agg(F.sum("value").alias("change"))
        .withColumn("balance", F.sum("change").over(account_window))
        .withColumn(
            "holds_until",
            coalesce(date_sub(lead("day").over(account_window), 1), lit(run_date)),
        )
    )
    return (
        balances.withColumn(
            "days_in_stock", count_if(col("balance") > 0).over(account_window)
        )
        .filter(col("balance") <= 0)
        .groupBy(*ACCOUNT_KEYS, "days_in_stock")
        .agg(
            F.min("day").alias("start_date"),
            F.max("holds_until").alias("end_date"),
            (datediff(F.max("holds_until"), F.min("day")) + 1).alias("days"),
            F.min("balance").alias("lowest_balance"),
            (F.max("holds_until") == run_date).alias("ongoing"),
        )
        .drop("days_in_stock")
    )


def measure_wastage(stock_moves: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute doses issued, doses administered and the wastage rate per account and year."""
    dose_counts_by_type = [
        struct(
            lit(type_id).alias("vaccine_type_id"),
            count_doses(
                col("doses"),
                *[
                    name
                    for name, dose in DOSES.items()
                    if dose.vaccine.stock_type_id == type_id
                ]
            ).alias("given"),
        )
        for type_id in STOCK_TYPE_NAMES
    ]
    administered_doses = (
        get_vaccination_forms(documents.dropna(subset=["provider_id"]))
        .groupBy(lower("provider_id").alias("provider"), "base_entity_id", "day")
        .agg(bit_or("doses").alias("doses"))
        .select("provider", "day", inline(array(*dose_counts_by_type)))
        .filter(col("given") > 0)
    )
    issued = col("issued")
    return (
        union_all([get_stock_issues(stock_moves), administered_doses])
        .groupBy(*ACCOUNT_KEYS, year("day").alias("year"))
        .agg(_total(issued).alias("issued"), _total(col("given")).alias("given"))
        .withColumn("wastage_rate", when(issued > 0, (issued - col("given")) / issued))
    )


def stock_monthly_ledger(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build a monthly stock ledger per provider and vaccine, with opening and closing balances."""
    return build_ledger(read_table(spark, data_dir, "stock_moves"), run_date)


def stockout_periods(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find stockout periods per provider and vaccine."""
    return find_stockouts(read_table(spark, data_dir, "stock_moves"), run_date)


def vaccine_wastage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the doses issued from stock with the doses recorded as administered."""
    return measure_wastage(
        read_table(spark, data_dir, "stock_moves"),
        read_documents(spark, data_dir, "vaccination"),
    )
