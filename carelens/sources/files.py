"""Readers for file-based inputs: upload envelopes, patient photos and the list of substitute names."""

import os
import zlib
from collections.abc import Iterator
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, replace, url_decode, xxhash64

from carelens.functions.dates import local_time
from carelens.sources.storage import literal_pattern

_FILES_PER_BATCH = 10_000
_MAX_LISTING_TASKS = 64


def read_envelope_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one envelope per file as `(message_id, file_path, body)`. The ID is a hash of the file name."""
    name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    files = spark.read.text(literal_pattern(folder), wholetext=True)
    return files.select(
        xxhash64(name).alias("message_id"),
        name.alias("file_path"),
        col("value").alias("body"),
    )


def list_photo_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a directory's files non-recursively using the `photo_files` schema, without reading their contents.

    Spark's file sources skip empty files, so executors list the directory directly. On a mounted file system, listing
    names is cheap but each stat call is a request, so the files are hash-partitioned by name across tasks. Arrow lists
    an `hdfs`, `s3` or `gs` URI in a single call, and therefore in a single task; for a very large directory, supply the
    storage inventory as the `photo_files` table instead.
    """
    uri = urlsplit(str(folder))
    is_mounted = uri.scheme in ("", "file")
    path = uri.path if uri.scheme == "file" else str(folder)
    num_shards = (
        min(spark.sparkContext.defaultParallelism, _MAX_LISTING_TASKS)
        if is_mounted
        else 1
    )

    def iter_entries(shard: int) -> Iterator[tuple[str, int, int]]:
        if is_mounted:
            with os.scandir(path) as listing:
                shard_files = (
                    file
                    for file in listing
                    if zlib.crc32(os.fsencode(file.name)) % num_shards == shard
                )
                yield from (
                    (file.name, file.stat().st_size, file.stat().st_mtime_ns)
                    for file in shard_files
                    if file.is_file()
                )
        else:
            file_system, remote_path = FileSystem.from_uri(path)
            listing = file_system.get_file_info(FileSelector(remote_path))
            yield from (
                (file.base_name, file.size, file.mtime_ns)
                for file in listing
                if file.is_file
            )

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for shard in batch["id"].to_pylist()
            for entry in iter_entries(shard)
        )
        while page := list(islice(entries, _FILES_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*page))),
                names=["file_path", "size_bytes", "modified_at"],
            )

    schema = "file_path string, size_bytes bigint, modified_at bigint"
    listing = spark.range(num_shards, numPartitions=num_shards).mapInArrow(
        list_files, schema
    )
    return listing.withColumn(
        "modified_at", local_time(expr("modified_at div 1000000"))
    )


def read_name_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a single-column CSV file with a header into a `name` column."""
    return spark.read.csv(
        literal_pattern(path), schema="name string", header=True, escape='"'
    )
