"""Helpers to read a table as a stream, process its micro-batches and query its checkpointed state."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from carelens.operators.rows import empty_dataframe
from carelens.session import require_settings
from carelens.sources.schemas import SCHEMAS
from carelens.sources.storage import (
    list_children,
    literal_pattern,
    materialize,
    session_settings,
    stage_scope,
)
from carelens.sources.tables import find_table

BatchHandler = Callable[[DataFrame, int], None]

# Late records are never dropped, so streaming state grows with the register and must be stored off-heap.
_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Maximum files per batch and trigger interval. Without `poll_seconds`, a job processes available data and stops."""

    files_per_batch: int = 1000
    poll_seconds: int | None = None


AVAILABLE_NOW = Pace()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Read a table as a streaming DataFrame that picks up new Parquet files."""
    require_settings(spark)
    table = find_table(spark, data_dir, name)
    paths = [
        literal_pattern(path).rpartition("/")
        for path in ([table] if isinstance(table, str) else table.folders)
    ]
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", pace.files_per_batch
    )
    # A glob pattern lets the path refer to a single file as well as directories.
    return reader.parquet(f"{paths[0][0]}/{{{','.join(path[2] for path in paths)}}}")


@stage_scope()
def handle_stored(
    spark: SparkSession, handle_batch: BatchHandler, batch: DataFrame, batch_id: int
) -> None:
    """Materialize a micro-batch before calling the handler, so that it can be read multiple times."""
    handle_batch(materialize(batch, reader=spark), batch_id)


def run_stream(
    stream_df: DataFrame,
    handle_batch: BatchHandler,
    output_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Pass each micro-batch's new or changed rows to `handle_batch`, resuming from the checkpoint in `output_dir`.

    After a failure the last batch is replayed with the same id, so the handler must overwrite that batch's output.
    """
    trigger = (
        {"processingTime": f"{pace.poll_seconds} seconds"}
        if pace.poll_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_dir}/_checkpoint"
    )
    spark = stream_df.sparkSession
    is_on_heap = spark.conf.get(_STATE_PROVIDER_SETTING).endswith(
        "HDFSBackedStateStoreProvider"
    )
    with session_settings(spark, _ROCKSDB_STATE_SETTINGS if is_on_heap else {}):
        query = (
            writer.foreachBatch(partial(handle_stored, spark, handle_batch))
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _read_latest_state(
    spark: SparkSession, output_dir: str, operator: str, **options: str
) -> DataFrame | None:
    """Read the state of the stream's only `operator` as of the last committed batch, or None if there is no commit."""
    checkpoint = f"{output_dir}/_checkpoint"
    batch_ids = [
        int(child)
        for child in list_children(spark, f"{checkpoint}/commits")
        if child.isdigit()
    ]
    if not batch_ids:
        return None
    operators = spark.read.load(checkpoint, "state-metadata", batchId=max(batch_ids))
    operator_id = (
        operators.filter(col("operatorName").startswith(operator)).first().operatorId
    )
    return spark.read.load(
        checkpoint,
        "statestore",
        batchId=max(batch_ids),
        operatorId=operator_id,
        **options,
    )


def read_aggregate_state(
    spark: SparkSession, output_dir: str, schema: str
) -> DataFrame:
    """Read one row per group of a streaming aggregation from its checkpoint, in parallel and without a shuffle.

    `schema` lists the grouping columns, then each function's aggregation buffer in order: its running value, plus the
    ordering value for `max_by`. The cost does not grow with the number of batches, and the stream may be running.
    """
    output_schema = StructType.fromDDL(schema)
    state = _read_latest_state(spark, output_dir, "stateStoreSave")
    if state is None:
        return empty_dataframe(spark, output_schema)
    # Spark names buffer fields after their aggregate function, so two counts can only be distinguished by position.
    buffer_fields = zip(
        output_schema.names[len(state.schema["key"].dataType) :],
        state.schema["value"].dataType,
        strict=True,
    )
    value_schema = StructType(
        [StructField(name, field.dataType) for name, field in buffer_fields]
    )
    return state.withColumn("value", col("value").cast(value_schema)).select(
        "key.*", "value.*"
    )


def read_map_state(
    spark: SparkSession, output_dir: str, name: str, schema: str
) -> DataFrame:
    """Read a stateful processor's map state from its checkpoint in parallel, as of the last committed batch.

    `schema` lists the grouping key, map key and map value columns. The stream may be running.
    """
    entries = _read_latest_state(
        spark, output_dir, "transformWithState", stateVarName=name
    )
    if entries is None:
        return empty_dataframe(spark, StructType.fromDDL(schema))
    return entries.select("key.*", "user_map_key.*", "user_map_value.*")
