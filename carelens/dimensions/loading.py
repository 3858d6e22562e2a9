"""Load the medical record system's dimension tables into flat lookup tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, explode, expr, lit, posexplode

from carelens.functions.lists import entries
from carelens.operators.rows import union_all
from carelens.sources.sinks import replace_tables
from carelens.sources.storage import resolve_output_dir
from carelens.sources.tables import read_validated

# Lookup key of each table, as a SQL expression.
LOOKUP_KEYS = {
    "location": "location_id",
    "location_tag_map": "location_id",
    "users": "lower(username)",
    "provider": "provider_id",
    "person_name": "person_id",
    "team_member": "person_id",
    "member_location": "location_id",
    "concept_name": "concept_id",
}


def flatten_dimensions(
    locations: DataFrame, staff: DataFrame, concept_names: DataFrame
) -> dict[str, DataFrame]:
    """Return the eight flat lookup tables, keyed by name. `entry_no` is an entry's zero-based array position."""

    def explode_staff_array(array_col: str) -> DataFrame:
        exploded = staff.select(
            "person_id", posexplode(entries(array_col)).alias("entry_no", "entry")
        )
        return exploded.select("person_id", "entry_no", "entry.*")

    members = explode_staff_array("memberships")
    return {
        "location": locations.drop("tag_ids"),
        "location_tag_map": locations.select(
            "location_id", explode(entries("tag_ids")).alias("location_tag_id")
        ),
        "users": staff.dropna(subset=["username"]).select("person_id", "username"),
        "provider": staff.dropna(subset=["provider_id"]).select(
            "provider_id", "person_id", "provider_name"
        ),
        "person_name": explode_staff_array("names"),
        "team_member": members.drop("location_ids"),
        "member_location": members.select(
            "person_id",
            "entry_no",
            explode(entries("location_ids")).alias("location_id"),
        ),
        "concept_name": concept_names,
    }


def load_dimension_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load locations, staff and concepts into eight flat lookup tables, and return their row and distinct key counts.

    `data_dir` is a directory of extracts or a `jdbc:` URL. A source with a missing or mistyped column fails schema
    validation before any table is overwritten. A table with more rows than distinct keys can cause join fan-out.
    """
    sources = [
        read_validated(spark, data_dir, name, jdbc_options)
        for name in ("locations", "staff", "concept_names")
    ]
    written = replace_tables(
        flatten_dimensions(*sources), resolve_output_dir(spark, output_dir)
    )
    return union_all(
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(expr(LOOKUP_KEYS[name])).alias("distinct_keys"),
        )
        for name, table in written.items()
    )
