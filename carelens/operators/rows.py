"""Helpers for selecting, combining and updating rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit, max_by, struct, when
from pyspark.sql.types import StructType

from carelens.sources.storage import is_small_file_source

_SPLIT_BYTES = 128 * 1024 * 1024


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key by `order`, treating nulls as the lowest values.

    Uses an aggregation instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest = max_by(struct(*value_cols), struct(*order))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def latest_where(condition: Column, value: Column | str, order: Column | str) -> Column:
    """Build an aggregate that returns `value`, even if null, from the last row by `order` that matches `condition`."""
    return max_by(
        value, when(condition, col(order) if isinstance(order, str) else order)
    )


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Set columns to `values`, including nulls, in rows that match `condition`. Other rows are unchanged."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    The optimizer inlines a projected expression into every filter that uses it, but never inlines a generator.
    """
    return df.withColumn(name, explode(array(value)))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input of a few small files to parallelize expensive per-row work. Large inputs are unchanged."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, key)
        if is_small_file_source(df, cores * _SPLIT_BYTES // 2, cores // 2)
        else df
    )


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals without starting a Python worker."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .limit(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
    )
