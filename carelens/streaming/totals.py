"""Running totals that count every record exactly once, including late and duplicate records.

There is no watermark, because records from tablets that were offline for months must still be counted. The state store
therefore holds the totals plus one small entry per deduplication key. Micro-batches never read the output tables, and
current totals are read from the state store rather than the change log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnull, lit, lower

from carelens.analytics.stock import ACCOUNT_KEYS, filter_valid_movements
from carelens.codes import DEMO_USERNAME
from carelens.documents.answers import get_vaccination_forms
from carelens.documents.parsing import parse_documents
from carelens.functions.dates import local_time
from carelens.functions.doses import dose_names
from carelens.operators.rows import union_all
from carelens.sources.storage import resolve_output_dir
from carelens.streaming.changes import ChangeLog
from carelens.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_aggregate_state,
    run_stream,
    stream_table,
)


def daily_dose_log(spark: SparkSession, output_dir: str) -> ChangeLog:
    schema = "event_date date, dose string, children bigint, submissions bigint"
    return ChangeLog(spark, f"{output_dir}/daily_doses", ["event_date", "dose"], schema)


def balance_log(spark: SparkSession, output_dir: str) -> ChangeLog:
    schema = "provider string, vaccine_type_id string, balance bigint, movements bigint, last_moved_at timestamp_ntz"
    return ChangeLog(spark, f"{output_dir}/stock_balances", ACCOUNT_KEYS, schema)


def current_daily_doses(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_aggregate_state(
        spark, output_dir, daily_dose_log(spark, output_dir).schema
    )


def current_balances(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = "provider string, vaccine_type_id string, balance bigint, movements bigint, last_moved_at bigint"
    return read_aggregate_state(spark, output_dir, schema).withColumns(
        {
            "last_moved_at": local_time(col("last_moved_at")),
            "out_of_stock": col("balance") <= 0,
        }
    )


def stream_daily_doses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the daily counts of each dose as vaccination forms arrive."""
    output_dir = resolve_output_dir(spark, output_dir)
    documents = parse_documents(
        stream_table(spark, data_dir, "doc_store", pace), ["vaccination"]
    )
    doses = get_vaccination_forms(
        documents.filter(~lower("provider_id").eqNullSafe(DEMO_USERNAME))
    ).select(
        col("day").alias("event_date"),
        explode(dose_names(col("doses"))).alias("dose"),
        "base_entity_id",
    )
    change_log = daily_dose_log(spark, output_dir)
    # Documents are never delivered twice, so only the distinct child count needs deduplication state.
    distinct_doses = doses.dropDuplicates().withColumn("is_first", lit(True))
    counts = union_all([distinct_doses, doses]).groupBy(*change_log.keys)
    counts = counts.agg(
        count("is_first").alias("children"),
        count_if(isnull("is_first")).alias("submissions"),
    )
    run_stream(counts, change_log.write, output_dir, pace)
    return current_daily_doses(spark, output_dir)


def stream_stock_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the balance per provider and vaccine from the stream of stock movements."""
    output_dir = resolve_output_dir(spark, output_dir)
    change_log = balance_log(spark, output_dir)
    movements = filter_valid_movements(
        stream_table(spark, data_dir, "stock_moves", pace)
    ).dropDuplicates()
    balances = movements.groupBy(*ACCOUNT_KEYS).agg(
        F.sum("value").alias("balance"),
        count("*").alias("movements"),
        local_time(F.max("date_created")).alias("last_moved_at"),
    )
    run_stream(balances, change_log.write, output_dir, pace)
    return current_balances(spark, output_dir)
