"""Validate and repair the organisation unit IDs that identify locations in the national reporting system."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, translate

from carelens.operators.checks import find_duplicate_keys
from carelens.operators.joins import mark_matches
from carelens.sources.catalog import StoredTable
from carelens.sources.sinks import TableWrite, replace_tables
from carelens.sources.storage import resolve_output_dir
from carelens.sources.tables import read_table

# The character that makes a location import fail, and its replacement.
INVALID_CHARACTER = "/"
REPLACEMENT = "7"


def _is_invalid() -> Column:
    return col("org_unit_uid").contains(INVALID_CHARACTER)


def count_invalid(locations: DataFrame) -> DataFrame:
    return locations.agg(
        count("org_unit_uid").alias("units"),
        count_if(_is_invalid()).alias("invalid_units"),
    )


def repair_ids(locations: DataFrame) -> DataFrame:
    return locations.withColumn(
        "org_unit_uid", translate("org_unit_uid", INVALID_CHARACTER, REPLACEMENT)
    )


def count_invalid_org_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the organisation unit IDs that block a location import."""
    return count_invalid(read_table(spark, data_dir, "locations"))


def repair_org_unit_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the locations with valid organisation unit IDs, and report ID changes and collisions."""
    locations = read_table(spark, data_dir, "locations")
    table_write = TableWrite(
        repair_ids(locations), rules={"valid_org_unit": _is_invalid()}
    )

    def require_valid_ids(written_tables: Mapping[str, StoredTable]) -> None:
        if written_tables["locations"].latest.broken_rules["valid_org_unit"]:
            raise RuntimeError(
                f"Some repaired ids still contain {INVALID_CHARACTER!r}."
            )

    stored = replace_tables(
        {"locations": table_write},
        resolve_output_dir(spark, output_dir),
        require_valid_ids,
    )["locations"]

    old_ids = locations.select("location_id", col("org_unit_uid").alias("old_uid"))
    new_ids = stored.select("location_id", col("org_unit_uid").alias("new_uid"))
    changes = old_ids.join(new_ids, "location_id").withColumn(
        "repaired", ~col("old_uid").eqNullSafe(col("new_uid"))
    )
    return mark_matches(
        changes, find_duplicate_keys(new_ids, ["new_uid"]), ["new_uid"], "collides"
    )
