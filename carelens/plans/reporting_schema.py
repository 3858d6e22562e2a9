"""Publish the fourteen views and the two document-based reports as a single SQL schema."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    when,
)

from carelens.documents.parsing import FORM_KINDS, read_documents
from carelens.documents.views import Register, build_views, clients, forms
from carelens.operators.checks import not_null_rules
from carelens.operators.joins import skew_join
from carelens.operators.rows import literal_rows, union_all
from carelens.reports import births, visits
from carelens.sources.catalog import (
    TableLayout,
    attach_schema,
    find_published_table,
    validate_schema_name,
)
from carelens.sources.gates import QualityGate
from carelens.sources.publishing import Release
from carelens.sources.sinks import (
    TableWrite,
    Writable,
    choose_bucket_count,
    replace_tables,
    write_tables,
)
from carelens.sources.storage import materialize, resolve_output_dir, stage_scope
from carelens.sources.tables import read_table, read_tables

FORM_VIEWS = [
    f"{kind.view}{suffix}" for kind in FORM_KINDS.values() for suffix in ("", "_obs")
]
REPORTS = [visits.TABLE, births.TABLE]

# Bucketing column for each table. This avoids a shuffle when joining form headers to observations, events to clients
# and visits to registrations, and joins on the client id never have to shuffle the client table.
JOIN_KEYS = {
    "event": "base_entity_id",
    "client": "base_entity_id",
    **dict.fromkeys(FORM_VIEWS, "event_id"),
    **dict.fromkeys(REPORTS, "zeir_id"),
}

# Columns that should never be null. Violating rows are counted but not dropped.
REQUIRED_COLUMNS = {
    **dict.fromkeys(["event", *FORM_VIEWS], ("event_id", "base_entity_id")),
    "client": ("client_id", "base_entity_id"),
    visits.TABLE: visits.REQUIRED_COLUMNS,
    births.TABLE: ("zeir_id",),
}


def build_tables(
    documents: DataFrame,
    locations: DataFrame,
    staff: DataFrame,
    concept_names: DataFrame,
    buckets: int,
) -> dict[str, Writable]:
    """Build all sixteen tables from a single pass over the documents.

    Numbering the visits takes several sequential Spark jobs, so the reports are built while the views are written.
    """

    def build_write(name: str, df: DataFrame) -> TableWrite:
        return TableWrite(
            df,
            TableLayout(JOIN_KEYS[name], buckets),
            not_null_rules(*REQUIRED_COLUMNS[name]),
        )

    # Partition so each table scans only its own documents. `type` is free text, so only these two get a partition.
    partition_type = when(col("type").isin("Event", "Client"), col("type"))
    parsed = materialize(
        documents.withColumn("type", partition_type), partition_by=["type", "kind"]
    )
    sources = Register(clients(parsed), forms(parsed)), locations, staff
    return {name: build_write(name, df) for name, df in build_views(parsed).items()} | {
        births.TABLE: lambda: build_write(
            births.TABLE, births.build_birth_register(*sources, concept_names)
        ),
        visits.TABLE: lambda: build_write(
            visits.TABLE, visits.build_visit_report(*sources)
        ),
    }


@stage_scope()
def refresh_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    schema: str,
    buckets: int = 0,
    stop_after: int | None = None,
    gate: QualityGate = QualityGate(),
) -> None:
    """Rebuild all tables in the schema and publish them atomically if they pass the quality `gate`.

    `buckets` defaults to the bucket count of the previous refresh. To simulate a killed job, `stop_after` stops after
    writing that many tables, without publishing them.
    """
    validate_schema_name(schema)
    published = find_published_table(spark, output_dir, "client")
    buckets = buckets or (published and published.latest.layout.buckets)
    buckets = buckets or choose_bucket_count(read_table(spark, data_dir, "doc_store"))
    lookups = read_tables(spark, data_dir, "locations", "staff", "concept_names")
    tables = build_tables(read_documents(spark, data_dir), *lookups, buckets)
    if stop_after is None:
        replace_tables(tables, output_dir, partial(gate.require_passing, output_dir))
        attach_schema(spark, output_dir, schema)
    else:
        write_tables(
            Release(spark, output_dir), dict(list(tables.items())[:stop_after])
        )


def schema_inventory(spark: SparkSession, schema: str) -> DataFrame:
    """Query each table by name and count its rows, distinct children and incomplete visits."""

    def select_with_table_name(name: str, *columns: Column | str) -> DataFrame:
        return spark.table(f"{schema}.{name}").select(
            lit(name).alias("table_name"), *columns
        )

    def select_inventory_columns(name: str) -> DataFrame:
        is_incomplete = visits.is_incomplete() if name == visits.TABLE else lit(False)
        return select_with_table_name(
            name, "zeir_id", lit(1).alias("rows"), is_incomplete.alias("is_incomplete")
        )

    # The join fans out for people with several register ids, so `rows` is set only on table totals, which never match.
    group_keys = ["table_name", "base_entity_id"]
    event_rows = union_all(
        select_with_table_name(name, "base_entity_id")
        for name in ("event", *FORM_VIEWS)
    )
    grouped = event_rows.groupingSets([group_keys, ["table_name"]], *group_keys).agg(
        when(grouping("base_entity_id") == 1, count("*")).alias("rows")
    )
    register_ids = (
        spark.table(f"{schema}.client").select("base_entity_id", "zeir_id").distinct()
    )
    joined = skew_join(grouped, register_ids, "base_entity_id")
    zero_counts = literal_rows(
        spark, [{"table_name": name, "rows": 0} for name in JOIN_KEYS]
    )
    return (
        union_all(
            [zero_counts, joined, *map(select_inventory_columns, ("client", *REPORTS))]
        )
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("zeir_id").alias("children"),
            count_if("is_incomplete").alias("incomplete_rows"),
        )
    )


def publish_reporting_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str = "reporting",
    buckets: int = 0,
    max_loss: float = 1.0,
    max_broken: float = 1.0,
) -> DataFrame:
    """Atomically publish the fourteen views and both document-based reports as SQL tables and return their counts.

    Nothing is published if a table would lose more than the fraction `max_loss` of its rows, or if more than the
    fraction `max_broken` of its rows are missing a required value.
    """
    gate = QualityGate(max_loss, max_broken)
    refresh_schema(
        spark,
        data_dir,
        resolve_output_dir(spark, output_dir),
        schema,
        buckets,
        gate=gate,
    )
    return materialize(schema_inventory(spark, schema))
