"""Helpers for accessing Spark's configured file system and materializing intermediate results on it."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, closing, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scope: ContextVar[ExitStack | None] = ContextVar("stage_scope", default=None)


def locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a `_SUCCESS` marker on commit, even if the cluster disables these markers."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether a `writer_with_success_marker` write to the directory has committed."""
    return exists(spark, f"{directory}/_SUCCESS")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = locate(spark, path)
    file_system.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _list_statuses(spark: SparkSession, directory: str, pattern: str) -> Sequence:
    """List matching file statuses. The array stays in the JVM, since a large table can have a million entries."""
    file_system, hadoop_path = locate(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return file_system.listStatus(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )


def list_children(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob pattern, or an empty list if the directory does not exist."""
    statuses = _list_statuses(spark, directory, pattern)
    return sorted(statuses[index].getPath().getName() for index in range(len(statuses)))


def count_children(spark: SparkSession, directory: str, pattern: str = "*") -> int:
    return len(_list_statuses(spark, directory, pattern))


def list_partition_values(
    spark: SparkSession, directory: str, column: str
) -> list[str]:
    """Return the partition values from a directory's `column=value` entries."""
    return [
        child.removeprefix(f"{column}=")
        for child in list_children(spark, directory, f"{column}=*")
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. Spark's catalog would resolve a relative path against the warehouse."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def literal_pattern(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def read_parquet(
    spark: SparkSession, *paths: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet from literal paths. Given a schema, return exactly its columns regardless of partitioning."""
    if schema is None:
        return spark.read.parquet(*map(literal_pattern, paths))
    df = spark.read.schema(schema).parquet(*map(literal_pattern, paths))
    return df if df.columns == schema.names else df.to(schema.toNullable())


def is_small_file_source(df: DataFrame, max_bytes: int, max_files: int) -> bool:
    """Return whether the input files are within the total size and file count limits. False if the size is unknown."""
    # Keep the list in the JVM: `df.inputFiles()` would fetch a large table's million paths one by one.
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not 0 < len(files) <= max_files:
        return False
    paths = [
        spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(file))
        for file in files
    ]
    hadoop_conf = spark._jsc.hadoopConfiguration()
    return (
        sum(
            path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()
            for path in paths
        )
        <= max_bytes
    )


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carelens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/carelens-{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch path."""
    return str(output_dir) if output_dir else new_scratch_path(spark, "output")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    with ExitStack() as restore_stack:
        for key, value in settings.items():
            previous_value = spark.conf.get(key, None)
            if previous_value is None:
                restore_stack.callback(spark.conf.unset, key)
            else:
                restore_stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark removes a write's shuffle files as soon as the write finishes."""
    return session_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), reader: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, for reuse or to truncate its lineage.

    Unlike a cache, the result survives executor loss; unlike `checkpoint()`, it is columnar and gives the optimizer
    accurate size statistics. It is deleted when the enclosing `stage_scope` exits, or otherwise at application exit.
    Shuffle files are cleaned up right after the write, since nothing will read them again.
    """
    spark = reader or df.sparkSession
    staging_dir = new_scratch_path(spark, "stage")
    file_system, hadoop_path = locate(spark, staging_dir)
    scope = _current_scope.get()
    if scope:
        scope.callback(file_system.delete, hadoop_path, True)
    with session_settings(df.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        df.write.partitionBy(*partition_by).parquet(staging_dir)
    if not scope:
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(literal_pattern(staging_dir))


@contextmanager
def stage_scope() -> Iterator[None]:
    """Delete the intermediate results that `materialize` wrote within a block or function when it exits.

    Any DataFrame used after the scope exits must read from a stored table, not from those intermediate results.
    """
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def register_scope_cleanup(callback: Callable[..., object], *args: object) -> None:
    """Register a callback to run when the enclosing `stage_scope` exits."""
    scope = _current_scope.get()
    if scope is None:
        raise RuntimeError("This needs an enclosing stage_scope.")
    scope.callback(callback, *args)


def staged(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate results."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        with ExitStack() as inner_scope:
            token = _current_scope.set(inner_scope)
            try:
                result_df = build(*args, **kwargs)
            finally:
                _current_scope.reset(token)
            return materialize(result_df)

    return wrapper
