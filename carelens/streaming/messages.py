"""Parse streaming messages and route them to separate success and failure outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from carelens.functions.json import bind, parse_leniently
from carelens.functions.text import full_name
from carelens.operators.rows import empty_dataframe, union_all
from carelens.sources.storage import exists, literal_pattern, resolve_output_dir
from carelens.streaming.runner import AVAILABLE_NOW, Pace, run_stream, stream_table

_CONTACTS_SCHEMA = (
    "struct<results: array<struct<uuid: string, blocked: boolean, stopped: boolean>>>"
)
_CHILDREN_SCHEMA = "array<struct<child: struct<firstName: string, lastName: string, fullName: string>>>"

# Maps each output array of a parsed contact message to its source contact field.
CONTACT_ARRAYS = {"rapidproid": "uuid", "blocked": "blocked", "stopped": "stopped"}


def parse_contact_status(body: Column) -> Column:
    """Parse the body into one array per contact field, in result order. Return null if it is not a JSON object."""

    def build_contact_arrays(message: Column) -> Column:
        results = coalesce(message["results"], array())
        arrays = [results[field].alias(name) for name, field in CONTACT_ARRAYS.items()]
        return when(message.isNotNull(), struct(*arrays))

    return bind(parse_leniently(body, _CONTACTS_SCHEMA), build_contact_arrays)


def parse_child_names(body: Column) -> Column:
    """Extract children's full names in order, falling back to first and last name. Null if the body is not a JSON array."""
    children = array_compact(parse_leniently(body, _CHILDREN_SCHEMA)["child"])
    return transform(
        children,
        lambda child: coalesce(
            child["fullName"], full_name(child["firstName"], child["lastName"])
        ),
    )


def route_messages(
    messages_df: DataFrame,
    payload: Column,
    key: str,
    output_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate and route a message stream, returning `(message_id, route, payload)` for all output so far.

    Messages with a non-null `payload` go to `success` as JSON Lines with the payload under `key`. The rest go to
    `failure` with their original body. IDs never expire from the state store, so even late redeliveries are dropped.
    """
    spark = messages_df.sparkSession
    failed_body = when(col("payload").isNull(), col("body"))
    parsed_df = messages_df.withColumn("payload", payload).select(
        "message_id", "payload", failed_body.alias("body")
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        for route, route_df in _split_by_route(batch_df, key).items():
            route_df.write.mode("overwrite").json(
                f"{output_dir}/{route}/batch={batch_id}", ignoreNullFields=False
            )

    run_stream(parsed_df.dropDuplicates(["message_id"]), route_batch, output_dir, pace)
    output_dfs = [
        _read_json_lines(spark, f"{output_dir}/{route}", route_df.schema).withColumn(
            "route", lit(route)
        )
        for route, route_df in _split_by_route(parsed_df, key).items()
    ]
    return union_all(output_dfs).select(
        "message_id", "route", col(f"`{key}`").alias("payload")
    )


def _split_by_route(df: DataFrame, key: str) -> dict[str, DataFrame]:
    has_failed = col("payload").isNull()
    return {
        "success": df.filter(~has_failed).select(
            "message_id", col("payload").alias(key)
        ),
        "failure": df.filter(has_failed).select("message_id", "body"),
    }


def _read_json_lines(
    spark: SparkSession, directory: str, schema: StructType
) -> DataFrame:
    if not exists(spark, directory):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).json(
        literal_pattern(directory), recursiveFileLookup=True
    )


def _stream_channel(
    spark: SparkSession, data_dir: str, channel: str, pace: Pace
) -> DataFrame:
    return stream_table(spark, data_dir, "inbox", pace).filter(
        col("channel") == channel
    )


def stream_contact_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: str = "response",
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Parse streaming contact messages and route each to the success or failure output."""
    messages_df = _stream_channel(spark, data_dir, "contacts", pace)
    routed_df = route_messages(
        messages_df,
        parse_contact_status(col("body")),
        key,
        resolve_output_dir(spark, output_dir),
        pace,
    )
    return routed_df.select("message_id", "route", "payload.*")


def stream_child_names(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Extract children's full names from streaming messages and route each message to the success or failure output."""
    messages_df = _stream_channel(spark, data_dir, "children", pace)
    routed_df = route_messages(
        messages_df,
        parse_child_names(col("body")),
        "children",
        resolve_output_dir(spark, output_dir),
        pace,
    )
    return routed_df.withColumnRenamed("payload", "children")
