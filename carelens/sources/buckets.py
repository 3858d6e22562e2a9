"""Bucketed staging tables for intermediate results that several steps group by the same key."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelens.operators.rows import empty_dataframe
from carelens.sources.catalog import ensure_working_schema
from carelens.sources.storage import (
    register_scope_cleanup,
    locate,
    new_scratch_path,
    qualify_path,
    shuffle_cleanup,
)


class BucketedCopy:
    """A staging table on shared storage, bucketed by `key` and dropped when the enclosing `stage_scope` exits.

    Spark can group it by its key, or join it to a table with the same bucket count, without a shuffle. Each task writes
    one file per bucket it has rows for, so rows should be partitioned by key before they are appended.
    """

    def __init__(
        self, spark: SparkSession, columns: str, key: str, buckets: int
    ) -> None:
        self._spark = spark
        self._name = f"{ensure_working_schema(spark)}.stage_{uuid.uuid4().hex}"
        staging_dir = qualify_path(spark, new_scratch_path(spark, "stage"))
        file_system, hadoop_path = locate(spark, staging_dir)
        register_scope_cleanup(file_system.delete, hadoop_path, True)
        register_scope_cleanup(spark.sql, f"DROP TABLE IF EXISTS {self._name}")

        buckets = min(
            buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        empty_df = empty_dataframe(spark, StructType.fromDDL(columns))
        empty_df.write.bucketBy(buckets, key).saveAsTable(
            self._name, "parquet", path=staging_dir
        )

    def append(self, df: DataFrame) -> None:
        with shuffle_cleanup(self._spark):
            df.select(self.read().columns).write.insertInto(self._name)

    def read(self) -> DataFrame:
        return self._spark.table(self._name)
