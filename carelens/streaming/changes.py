"""Change log sink that writes each micro-batch's changed rows as plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from carelens.operators.rows import latest_per_key, empty_dataframe
from carelens.sources.storage import (
    list_partition_values,
    is_complete,
    writer_with_success_marker,
    read_parquet,
)

WITHDRAWN = "withdrawn"


@dataclass(frozen=True)
class ChangeLog:
    """A log of upserts and retractions (`withdrawn` rows), with one `batch=<id>` directory per micro-batch.

    The stream never reads the log back; its state lives in Spark's state store. Consumers can process the batches in
    order, or call `read` for the current snapshot.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: str

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch with one row per key. Idempotent: a retried batch overwrites its previous output."""
        df = (
            changes_df
            if WITHDRAWN in changes_df.columns
            else changes_df.withColumn(WITHDRAWN, lit(False))
        )
        df = df.withColumn("batch_id", lit(batch_id)).to(self._stored_schema)
        writer_with_success_marker(df).mode("overwrite").parquet(
            f"{self.path}/batch={batch_id}"
        )

    def changes(self) -> DataFrame:
        """Return all committed rows with their `batch_id`. Batches run in order, so only the last can be incomplete."""
        batch_ids = sorted(
            map(int, list_partition_values(self.spark, self.path, "batch"))
        )
        batch_dirs = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        if batch_dirs and not is_complete(self.spark, batch_dirs[-1]):
            batch_dirs.pop()
        if not batch_dirs:
            return empty_dataframe(self.spark, self._stored_schema)
        return read_parquet(self.spark, *batch_dirs, schema=self._stored_schema)

    def read(self) -> DataFrame:
        """Return the latest row per key, excluding keys whose latest change is a retraction."""
        latest_df = latest_per_key(self.changes(), self.keys, ["batch_id", WITHDRAWN])
        return latest_df.filter(~col(WITHDRAWN)).select(
            StructType.fromDDL(self.schema).names
        )

    @property
    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(
            f"{self.schema}, {WITHDRAWN} boolean, batch_id bigint"
        )
