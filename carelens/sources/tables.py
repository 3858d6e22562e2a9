"""Read input tables from Parquet or a database using their declared schemas.

A source is a directory or a `jdbc:` URL. Jobs also accept a list of sources, with any JDBC URL last. Each table is read
from the first source that has it, so a job can overlay tables repaired by another job on the original input.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from carelens.session import require_settings
from carelens.sources.catalog import StoredTable, find_published_table
from carelens.sources.database import open_table, read_in_parallel
from carelens.sources.parts import require_no_pending_change
from carelens.sources.publishing import RELEASE_PATTERN
from carelens.sources.schemas import FLAT_SCHEMAS, SCHEMAS
from carelens.sources.storage import count_children, exists, read_parquet

# Includes boolean because databases often store 0/1 flags that way.
_INTEGER_WIDTHS = ("boolean", "tinyint", "smallint", "int", "bigint")


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from the source or has an incompatible type."""


def get_extract_path(data_dir: str, name: str) -> str:
    """Return the path of a table's extract, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def flatten_sources(*sources: str | Sequence[str]) -> list[str]:
    """Flatten sources and lists of sources into a single list."""
    return [
        str(source)
        for entry in sources
        for source in (entry if isinstance(entry, list | tuple) else [entry])
    ]


def _is_database(source: StoredTable | str) -> bool:
    return isinstance(source, str) and source.startswith("jdbc:")


def find_table(
    spark: SparkSession, data_dir: str | Sequence[str], name: str
) -> StoredTable | str:
    """Resolve a name to a published table, path or JDBC URL. Within a directory, a published table takes precedence."""
    for source in flatten_sources(data_dir):
        if _is_database(source):
            return source
        if entry_count := count_children(spark, f"{source}/{name}"):
            if published_table := find_published_table(spark, source, name):
                if published_table.latest.layout.part_key:
                    require_no_pending_change(spark, source)
                return published_table
            if entry_count > count_children(spark, f"{source}/{name}", RELEASE_PATTERN):
                return f"{source}/{name}"
        if exists(spark, get_extract_path(source, name)):
            return get_extract_path(source, name)
    raise FileNotFoundError(f"{data_dir} has no table {name}")


def _read_files(
    spark: SparkSession, source: StoredTable | str, schema: StructType | None = None
) -> DataFrame:
    return (
        source.read(schema)
        if isinstance(source, StoredTable)
        else read_parquet(spark, source, schema=schema)
    )


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any table in a directory using its stored schema."""
    return _read_files(spark, find_table(spark, data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    require_settings(spark)
    source = find_table(spark, data_dir, name)
    if _is_database(source):
        return read_validated(spark, source, name)
    return _read_files(spark, source, StructType.fromDDL(SCHEMAS[name]))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_validated(
    spark: SparkSession,
    data_dir: str,
    name: str,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table after validating the source schema against the declared schema.

    Databases store array columns as JSON strings, which are parsed on read.
    """
    require_settings(spark)
    expected_schema = StructType.fromDDL((SCHEMAS | FLAT_SCHEMAS)[name])
    source = find_table(spark, data_dir, name)

    def parse_json_arrays(df: DataFrame) -> DataFrame:
        string_columns = {
            field.name.lower()
            for field in df.schema
            if isinstance(field.dataType, StringType)
        }
        array_fields = [
            field
            for field in expected_schema
            if isinstance(field.dataType, ArrayType) and field.name in string_columns
        ]
        return df.withColumns(
            {
                f.name: from_json(f.name, f.dataType, {"mode": "FAILFAST"})
                for f in array_fields
            }
        )

    if _is_database(source):
        _require_columns(
            name,
            parse_json_arrays(
                open_table(spark, source, name, jdbc_options or {})
            ).schema,
            expected_schema,
        )
        df = parse_json_arrays(
            read_in_parallel(
                spark, source, name, expected_schema[0].name, jdbc_options or {}
            )
        )
    else:
        df = _read_files(spark, source)
        _require_columns(name, df.schema, expected_schema)
    casts = {
        f.name: col(f.name).cast(f.dataType)
        for f in expected_schema
        if not isinstance(f.dataType, ArrayType)
    }
    return df.withColumns(casts).to(expected_schema)


def _require_columns(name: str, actual: StructType, expected: StructType) -> None:
    mismatches = _find_schema_mismatches(actual, expected, name)
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


def _find_schema_mismatches(
    actual: DataType | None, expected: DataType, path: str
) -> list[str]:
    """List the reasons `actual` cannot be read as `expected`. Extra fields and narrower integer types are allowed."""
    if actual is None:
        return [f"{path} is missing"]
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        field_types = {field.name.lower(): field.dataType for field in actual}
        return [
            mismatch
            for field in expected
            for mismatch in _find_schema_mismatches(
                field_types.get(field.name), field.dataType, f"{path}.{field.name}"
            )
        ]
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _find_schema_mismatches(
            actual.elementType, expected.elementType, f"{path}[]"
        )
    actual_type = actual.simpleString()
    expected_type = expected.simpleString()
    is_narrower = (
        expected_type in _INTEGER_WIDTHS
        and actual_type in _INTEGER_WIDTHS[: _INTEGER_WIDTHS.index(expected_type)]
    )
    return (
        []
        if actual_type == expected_type or is_narrower
        else [f"{path} is {actual_type}, not {expected_type}"]
    )
