"""Parallel JDBC reads, with one connection per key range."""

import os
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import IntegralType

_DEFAULT_JDBC_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "numPartitions": "8",
}
# String keys are grouped by this many characters past their common prefix, which bounds the size of the histogram.
_PREFIX_LENGTH = 2


def open_table(
    spark: SparkSession, url: str, table: str, options: Mapping[str, str]
) -> DataFrame:
    """Read the table over a single JDBC connection, which is enough to get its schema."""
    return spark.read.jdbc(url, table, properties={**_DEFAULT_JDBC_OPTIONS, **options})


def read_in_parallel(
    spark: SparkSession, url: str, table: str, key: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a table partitioned by key range. The database computes the key distribution, avoiding a scan in Spark."""
    properties = {**_DEFAULT_JDBC_OPTIONS, **options}
    unpartitioned_df = open_table(spark, url, table, options)
    key_field = next(
        field for field in unpartitioned_df.schema if field.name.lower() == key
    )
    column = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(
        key_field.name
    )
    num_partitions = int(properties["numPartitions"])

    def run_query(query: str) -> list[Row]:
        return open_table(spark, url, f"({query}) answer", options).collect()

    ((min_key, max_key),) = run_query(
        f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
    )
    if min_key == max_key:
        return unpartitioned_df
    if isinstance(key_field.dataType, IntegralType):
        return spark.read.jdbc(
            url,
            table,
            key_field.name,
            min_key,
            max_key,
            num_partitions,
            properties=properties,
        )

    prefix_expr = f"SUBSTR({column}, 1, {len(os.path.commonprefix([min_key, max_key])) + _PREFIX_LENGTH})"
    prefix_query = (
        f"SELECT {prefix_expr} AS prefix FROM {table} WHERE {column} IS NOT NULL"
    )
    prefix_counts = sorted(
        run_query(
            f"SELECT prefix, COUNT(*) AS keyed FROM ({prefix_query}) prefixes GROUP BY prefix"
        )
    )
    return spark.read.jdbc(
        url,
        table,
        predicates=_build_text_range_predicates(column, prefix_counts, num_partitions),
        properties=properties,
    )


def _build_text_range_predicates(
    column: str, prefix_counts: list[Row], num_partitions: int
) -> list[str]:
    """Build range predicates such that every row matches exactly one, regardless of the database's collation."""
    *offsets, total = accumulate((count for _, count in prefix_counts), initial=0)
    lower_bounds = {}
    for (prefix, _), offset in zip(prefix_counts, offsets):
        if not {"'", "\\"} & set(prefix):
            lower_bounds.setdefault(offset * num_partitions // total, prefix)
    conditions = [
        f"{column} < '{bound}'"
        for partition_id, bound in lower_bounds.items()
        if partition_id
    ]
    negations = [f"NOT ({condition})" for condition in conditions]
    predicates = [
        " AND ".join([*negations[:index], condition])
        for index, condition in enumerate(conditions)
    ]
    return [*predicates, f"{column} IS NULL OR {' AND '.join(negations) or '1 = 1'}"]
