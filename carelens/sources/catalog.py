"""Read published tables and register them in the Spark catalog.

Each table version stores its schema and layout in its own directory. Any session can therefore register the tables from
their path alone, and an in-memory catalog is sufficient.
"""

import hashlib
import json
import re
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import StructType

from carelens.functions.stored import readers_defined
from carelens.operators.rows import literal_rows
from carelens.sources.publishing import (
    RELEASE_PATTERN,
    list_committed_releases,
    list_published_folders,
)
from carelens.sources.storage import (
    list_children,
    exists,
    qualify_path,
    read_parquet,
    read_text,
    shared_root,
    write_text,
)

_METADATA_FILE = "_table.json"
# Internal schema for bucketed tables that a job reads or writes but the caller has not registered.
_WORKING_SCHEMA = "carelens_buckets"


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: optionally bucketed and sorted by `bucket_key`, or partitioned by `part_key`."""

    bucket_key: str | None = None
    buckets: int = 0
    part_key: str | None = None


@dataclass(frozen=True)
class Version:
    """The table version written by one release: a full snapshot, or appended rows if `adds` is set."""

    folder: str
    schema: StructType
    layout: TableLayout = TableLayout()
    adds: bool = False
    row_count: int = 0
    broken_rules: Mapping[str, int] = field(default_factory=dict)

    @property
    def release(self) -> str:
        return self.folder.rpartition("/")[2]

    def save(self, spark: SparkSession) -> None:
        metadata = asdict(self) | {"schema": self.schema.jsonValue()}
        del metadata["folder"]
        write_text(spark, f"{self.folder}/{_METADATA_FILE}", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Version":
        metadata = json.loads(read_text(spark, f"{folder}/{_METADATA_FILE}"))
        return cls(
            folder,
            StructType.fromJson(metadata.pop("schema")),
            TableLayout(**metadata.pop("layout")),
            **metadata,
        )


@dataclass(frozen=True)
class StoredTable:
    """A table made up of one or more versions, ordered oldest first."""

    spark: SparkSession
    versions: tuple[Version, ...]

    @property
    def latest(self) -> Version:
        return self.versions[-1]

    @property
    def folders(self) -> list[str]:
        return [version.folder for version in self.versions]

    @property
    def row_count(self) -> int:
        return sum(version.row_count for version in self.versions)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table. A bucketed table is registered first, as Spark only gets bucket metadata from the catalog."""
        schema = schema or self.latest.schema
        if not self.latest.layout.buckets:
            return read_parquet(self.spark, *self.folders, schema=schema)
        return (
            self.spark.table(self.enter(ensure_working_schema(self.spark)))
            .filter(self.holds_row())
            .select(schema.names)
        )

    def holds_row(self) -> Column:
        """Return a predicate that filters the table registered by `enter` to these versions."""
        return col("_release").isin([version.release for version in self.versions])

    def enter(self, schema_name: str) -> str:
        """Register the versions as partitions of an external table unique to this path, schema and layout."""
        table_dir = self.latest.folder.rpartition("/")[0]
        layout = self.latest.layout
        schema = self.latest.schema.toNullable()
        fingerprint = hashlib.sha256(
            repr((table_dir, schema.simpleString(), layout)).encode()
        ).hexdigest()[:16]
        table_name = f"{schema_name}.releases_{fingerprint}"
        key = layout.bucket_key
        bucket_clause = (
            f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {layout.buckets} BUCKETS"
            if key
            else ""
        )
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}, _release STRING) USING parquet
            PARTITIONED BY (_release) {bucket_clause} LOCATION {_location_literal(self.spark, table_dir)}
        """)
        partitions = [
            f"PARTITION (_release = '{version.release}') LOCATION {_location_literal(self.spark, version.folder)}"
            for version in self.versions
        ]
        self.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partitions)}"
        )
        return table_name


def _location_literal(spark: SparkSession, path: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", qualify_path(spark, path)) + "'"


def _create_schema(spark: SparkSession, schema_name: str) -> None:
    """Create the schema at a separate, empty location, so that dropping it cannot delete published data."""
    location = _location_literal(
        spark, f"{shared_root(spark)}/carelens-schema-{schema_name}"
    )
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION {location}")


def ensure_working_schema(spark: SparkSession) -> str:
    _create_schema(spark, _WORKING_SCHEMA)
    return _WORKING_SCHEMA


def find_published_table(
    spark: SparkSession, root: str, name: str, releases: Collection[str] | None = None
) -> StoredTable | None:
    """Return a published table, either current or as of the given `releases`, or None if it does not exist."""
    versions = []
    for folder in reversed(list_published_folders(spark, root, name, releases)):
        if not exists(spark, f"{folder}/{_METADATA_FILE}"):
            break
        versions.insert(0, Version.load(spark, folder))
        if not versions[0].adds:
            break
    return StoredTable(spark, tuple(versions)) if versions else None


def get_published_table(spark: SparkSession, root: str, name: str) -> StoredTable:
    if table := find_published_table(spark, root, name):
        return table
    raise FileNotFoundError(f"No table {name} was published in {root}")


def find_previous_version(
    spark: SparkSession, root: str, name: str, versions_back: int = 1
) -> StoredTable | None:
    """Return a table as it was before its last `versions_back` releases, or None if it did not exist yet."""
    releases = [
        folder.rpartition("/")[2]
        for folder in list_published_folders(spark, root, name)
    ]
    return find_published_table(
        spark, root, name, releases[: max(len(releases) - versions_back, 0)]
    )


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    return get_published_table(spark, root, name).read()


def get_published_tables(spark: SparkSession, root: str) -> dict[str, StoredTable]:
    """Return a consistent snapshot of all tables under `root`, even if a release is committed concurrently."""
    releases = list_committed_releases(spark, root)
    names = [name for name in list_children(spark, root) if not name.startswith("_")]
    return {
        name: table
        for name in names
        if (table := find_published_table(spark, root, name, releases))
    }


def validate_schema_name(schema_name: str) -> None:
    if not re.fullmatch(r"[A-Za-z]\w*", schema_name, re.ASCII):
        raise ValueError(
            f"A schema's name has letters, digits and underscores, unlike {schema_name!r}."
        )


def attach_schema(spark: SparkSession, root: str, schema_name: str) -> list[str]:
    """Register the current snapshot of each table under `root` as `schema_name.table`, and return the table names.

    Each table is exposed as a view that looks up its releases in the `current_releases` view. Altering that view
    switches all tables atomically, even in a catalog shared with other sessions. A table is only updated separately if
    it is partitioned or its schema, layout or location has changed.
    """
    validate_schema_name(schema_name)
    tables = get_published_tables(spark, root)
    releases_view = f"{schema_name}.current_releases"
    if not tables:
        raise FileNotFoundError(f"No table was published in {root}")
    _create_schema(spark, schema_name)
    current_releases = (
        spark.table(releases_view).first().asDict()
        if spark.catalog.tableExists(releases_view)
        else {}
    )
    definitions = {}
    for name, table in tables.items():
        if table.latest.layout.part_key:
            definitions[name] = (
                f"SELECT * FROM {_register_partitioned_table(table, schema_name)}"
            )
            continue
        external_table = table.enter(schema_name)
        column = external_table.partition(".")[2]
        current_releases[column] = ",".join(
            version.release for version in table.versions
        )
        is_current = (
            f"find_in_set(_release, (SELECT {column} FROM {releases_view})) > 0"
        )
        definitions[name] = (
            f"SELECT * EXCEPT (_release) FROM {external_table} WHERE {is_current}"
        )

    if current_releases:
        _create_or_alter_view(
            spark,
            releases_view,
            "SELECT "
            + ", ".join(
                f"'{value}' AS {column}" for column, value in current_releases.items()
            ),
        )
    for name, definition in definitions.items():
        _create_or_alter_view(spark, f"{schema_name}.`{name}`", definition)
    return list(tables)


def _register_partitioned_table(table: StoredTable, schema_name: str) -> str:
    spark, version = table.spark, table.latest
    name = f"{schema_name}.parts_{hashlib.sha256(version.folder.encode()).hexdigest()[:16]}"
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} ({version.schema.toNullable().toDDL()}) USING parquet
        PARTITIONED BY (`{version.layout.part_key}`) LOCATION {_location_literal(spark, version.folder)}
    """)
    spark.catalog.recoverPartitions(name)
    return name


def _create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create the view, or alter it if it exists, because replacing a view would drop it first."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def query_published(
    spark: SparkSession, data_dir: str, statement: str, schema: str = "reporting"
) -> DataFrame:
    """Run SQL against the tables published in a directory, using unqualified or schema-qualified names.

    The views hold strings. `wall_time`, `wall_date`, `read_number` and `age_months` parse them as the reports do.
    """
    attach_schema(spark, data_dir, schema)
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(schema)
    try:
        with readers_defined(spark):
            return spark.sql(statement)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def list_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every published table's version directories, with the row and rule violation counts recorded on write.

    The status is `current`, `superseded`, or `unfinished` if the job was interrupted or is still running. The owner can
    delete superseded and unfinished directories once no job is using them.
    """
    releases = list_committed_releases(spark, data_dir)
    records = []
    for name, table in get_published_tables(spark, data_dir).items():
        for release in list_children(spark, f"{data_dir}/{name}", RELEASE_PATTERN):
            folder = f"{data_dir}/{name}/{release}"
            status = "unfinished"
            counts = {}
            if release in releases:
                version = Version.load(spark, folder)
                status = "current" if folder in table.folders else "superseded"
                counts = {
                    "row_count": version.row_count,
                    "broken_rules": version.broken_rules,
                }
            records.append(
                {
                    "table_name": name,
                    "folder": folder,
                    "status": status,
                    "counts": json.dumps(counts),
                }
            )
    if not records:
        raise FileNotFoundError(f"No table was published in {data_dir}")
    counts = from_json("counts", "row_count bigint, broken_rules map<string, bigint>")
    return (
        literal_rows(spark, records)
        .withColumn("counts", counts)
        .select("table_name", "folder", "status", "counts.*")
    )
