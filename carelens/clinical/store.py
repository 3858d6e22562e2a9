"""A reporting copy of encounters and obs, bucketed so that joins and aggregations by encounter avoid a shuffle.

Both tables are bucketed and sorted by `encounter_id`, with the same bucket count. A delivery appends its new rows to
both in a single release without rewriting existing files. Any job that uses the store as an input directory gets
bucketed reads. Use at least as many buckets as those jobs have shuffle partitions, or Spark may reshuffle the rows in
a later join.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    zeroifnull,
)

from carelens.operators.joins import sparse_join
from carelens.operators.rows import literal_rows
from carelens.sources.catalog import TableLayout, get_published_tables
from carelens.sources.publishing import Release
from carelens.sources.sinks import TableWrite, choose_bucket_count, write_tables
from carelens.sources.storage import materialize, resolve_output_dir, stage_scope
from carelens.sources.tables import read_tables

log = logging.getLogger(__name__)

# Primary key column of each table in the store.
PRIMARY_KEYS = {"encounters": "encounter_id", "obs": "obs_id"}
DELIVERY_TABLE = "deliveries"


@stage_scope()
def add_delivery(
    store_dir: str, encounters: DataFrame, obs: DataFrame, buckets: int = 0
) -> DataFrame:
    """Append the rows with new primary keys, and return the stored and skipped row counts per table.

    Primary keys must be unique within a delivery. Stored rows are tagged with their `delivery` number. An obs may
    arrive before or after its encounter, or have none. The first delivery sets the number of `buckets`, derived from
    its size by default. Deliveries are atomic, so an interrupted job is safe to rerun. Concurrent loads into the same
    store are not supported.
    """
    spark = encounters.sparkSession
    existing = get_published_tables(spark, store_dir)
    incoming = {"encounters": encounters, "obs": obs}
    delivery_number = (
        len(existing[DELIVERY_TABLE].versions) + 1 if DELIVERY_TABLE in existing else 1
    )
    if delivery_number == 1 and existing.keys() & incoming.keys():
        raise FileExistsError(
            f"{store_dir} holds encounters or obs that another job has published."
        )
    layout = (
        existing["obs"].latest.layout
        if delivery_number > 1
        else TableLayout("encounter_id", buckets or choose_bucket_count(obs))
    )

    def get_new_rows(name: str) -> DataFrame:
        df = incoming[name].withColumn("delivery", lit(delivery_number))
        primary_key = PRIMARY_KEYS[name]
        if delivery_number == 1:
            return df
        # Later extracts mostly repeat existing rows, so shuffle only the primary keys to find the new ones.
        new_ids = materialize(
            df.select(primary_key).join(existing[name].read(), primary_key, "left_anti")
        )
        return sparse_join(df, new_ids, primary_key).to(
            existing[name].latest.schema.toNullable()
        )

    with Release(spark, store_dir) as release:
        written = write_tables(
            release,
            {
                name: TableWrite(get_new_rows(name), layout, adds=True)
                for name in incoming
            },
        )
        counts = [
            {
                "delivery": delivery_number,
                "table_name": name,
                "stored": written[name].latest.row_count,
                "rows": df.count(),
            }
            for name, df in incoming.items()
        ]
        report = literal_rows(spark, counts).selectExpr(
            "delivery",
            "table_name",
            "bigint(stored) AS rows_stored",
            "bigint(rows - stored) AS rows_skipped",
        )
        report = write_tables(release, {DELIVERY_TABLE: TableWrite(report, adds=True)})[
            DELIVERY_TABLE
        ]
    for table_counts in counts:
        log.info(
            "Delivery %(delivery)d stored %(stored)d of its %(rows)d rows of %(table_name)s",
            table_counts,
        )
    return report.read()


def rebucket_encounter_store(
    spark: SparkSession, data_dir: str, buckets: int = 0
) -> DataFrame:
    """Compact all deliveries in an encounter store, optionally changing the bucket count.

    Each delivery adds files to every bucket, and each bucket is processed by a single task, so run this periodically
    as the store grows. Both tables are rewritten atomically with their rows unchanged, and later deliveries use the
    new layout.
    """
    with Release(spark, data_dir) as release:
        existing = get_published_tables(spark, data_dir)
        if DELIVERY_TABLE not in existing:
            raise FileNotFoundError(f"{data_dir} is not an encounter store.")
        previous_buckets = existing["obs"].latest.layout.buckets
        layout = TableLayout("encounter_id", buckets or previous_buckets)
        written = write_tables(
            release,
            {name: TableWrite(existing[name].read(), layout) for name in PRIMARY_KEYS},
        )
    report = [
        {
            "table_name": name,
            "row_count": table.row_count,
            "folders_before": len(existing[name].folders),
        }
        for name, table in written.items()
    ]
    return literal_rows(
        spark,
        [
            row | {"buckets_before": previous_buckets, "buckets": layout.buckets}
            for row in report
        ],
    )


def summarise_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each encounter id in either table with its encounter details (if loaded), obs count and concepts."""
    tables = get_published_tables(spark, store_dir)
    obs_by_encounter = (
        tables["obs"]
        .read()
        .filter(col("encounter_id").isNotNull())
        .groupBy("encounter_id")
    )
    obs_by_encounter = obs_by_encounter.agg(
        count("*").alias("rows"),
        sort_array(collect_set("concept_id")).alias("concepts"),
    )
    return (
        tables["encounters"]
        .read()
        .join(obs_by_encounter, "encounter_id", "full")
        .select(
            "encounter_id",
            "encounter_type",
            "patient_id",
            "voided",
            "delivery",
            zeroifnull("rows").alias("obs_count"),
            coalesce("concepts", array().cast("array<bigint>")).alias("concepts"),
        )
    )


def load_encounter_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, buckets: int = 0
) -> DataFrame:
    """Append an extract's new encounters and obs to the store in the output directory, and summarise each encounter."""
    store_dir = resolve_output_dir(spark, output_dir)
    add_delivery(store_dir, *read_tables(spark, data_dir, *PRIMARY_KEYS), buckets)
    return summarise_store(spark, store_dir)
