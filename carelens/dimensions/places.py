"""The location hierarchy: lookups by uuid and name, district and province resolution, and ancestor paths."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    when,
)

from carelens.codes import LocationTag
from carelens.functions.text import strip_prefix
from carelens.operators.graph import ancestor_paths
from carelens.operators.joins import join_dimension
from carelens.operators.rows import union_all
from carelens.sources.tables import read_table


@dataclass(frozen=True)
class AreaRule:
    """A report's rule for resolving a location's district and stripping deployment prefixes from location names.

    A facility is a direct child of its district, and a zone is one level deeper. Reports differ in how they handle
    locations with both tags or neither, and each keeps its own rule so that its figures stay comparable over time.
    """

    name: str
    both_tags_mean_zone: bool
    needs_tag: bool
    prefixes: tuple[str, ...]
    ignore_prefix_case: bool = False

    def is_zone(self) -> Column:
        has_zone_tag = has_tag(LocationTag.ZONE)
        return (
            has_zone_tag
            if self.both_tags_mean_zone
            else has_zone_tag & ~has_tag(LocationTag.FACILITY)
        )

    def display_name(self, name: Column | str) -> Column:
        return strip_prefix(name, self.prefixes, self.ignore_prefix_case)


FACILITY_FIRST = AreaRule(
    "facility_first",
    both_tags_mean_zone=False,
    needs_tag=False,
    prefixes=("so ", "we "),
)
ZONE_FIRST = AreaRule(
    "zone_first", both_tags_mean_zone=True, needs_tag=False, prefixes=("so ", "we ")
)
TAGGED_ONLY = AreaRule(
    "tagged_only",
    both_tags_mean_zone=True,
    needs_tag=True,
    prefixes=("so ",),
    ignore_prefix_case=True,
)

# Sentinel for a location that is null or not in the hierarchy but must still be included in totals.
UNKNOWN_LOCATION_ID = -1


def has_tag(tag: int, tags_col: str = "tag_ids") -> Column:
    return coalesce(array_contains(tags_col, tag), lit(False))


def with_ancestors(locations: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add one struct column per level holding the full ancestor row (parent, grandparent and so on), or null."""
    tree, parent_id_col = locations, "parent_location"
    for level in levels:
        ancestors = locations.select(
            col("location_id").alias("_link"), struct(*locations.columns).alias(level)
        )
        tree = join_dimension(
            tree.withColumn("_link", col(parent_id_col)), ancestors, "_link"
        ).drop("_link")
        parent_id_col = f"{level}.parent_location"
    return tree


def resolve_areas(locations: DataFrame, rule: AreaRule) -> DataFrame:
    """Resolve each location's display name, district and province. Unmatched area ids are kept with a null name."""
    return _select_areas(with_ancestors(locations, ["up1", "up2", "up3"]), rule)


def _select_areas(tree: DataFrame, rule: AreaRule) -> DataFrame:
    def select_by_level(zone_col: str, facility_col: str) -> Column:
        is_facility = has_tag(LocationTag.FACILITY) if rule.needs_tag else lit(True)
        return when(rule.is_zone(), col(zone_col)).when(is_facility, col(facility_col))

    return tree.select(
        "location_id",
        rule.display_name("name").alias("facility_name"),
        select_by_level("up1.parent_location", "parent_location").alias("district_id"),
        rule.display_name(select_by_level("up2.name", "up1.name")).alias(
            "district_name"
        ),
        select_by_level("up2.parent_location", "up1.parent_location").alias(
            "province_id"
        ),
        rule.display_name(select_by_level("up3.name", "up2.name")).alias(
            "province_name"
        ),
    )


def get_known_areas(locations: DataFrame) -> DataFrame:
    """Return `(location_id, district_id, province_id)` for rollups, with null for areas not in the hierarchy."""
    return resolve_areas(locations, ZONE_FIRST).select(
        "location_id",
        when(col("district_name").isNotNull(), col("district_id")).alias("district_id"),
        when(col("province_name").isNotNull(), col("province_id")).alias("province_id"),
    )


def get_reporting_facilities(locations: DataFrame) -> DataFrame:
    """Return `(location_id, facility_id)` for each facility and its direct child zones."""
    is_facility_zone = has_tag(LocationTag.ZONE) & has_tag(
        LocationTag.FACILITY, "parent.tag_ids"
    )
    facility_id = when(has_tag(LocationTag.FACILITY), col("location_id")).when(
        is_facility_zone, col("parent_location")
    )
    return (
        with_ancestors(locations, ["parent"])
        .select("location_id", facility_id.alias("facility_id"))
        .dropna()
    )


def build_location_lookup(
    locations: DataFrame, by: str, key: str, **columns: str
) -> DataFrame:
    """Build a lookup deduplicated on `by`, keeping the location with the highest `location_id`.

    The `by` column is renamed to `key`, and `columns` maps output names to source columns.
    """
    agg_exprs = [
        max_by(column, "location_id").alias(name) for name, column in columns.items()
    ]
    return locations.groupBy(col(by).alias(key)).agg(*agg_exprs)


def build_location_closure(locations: DataFrame) -> DataFrame:
    """Build the closure table `(location_id, ancestor_id, distance)`, including each location as its own ancestor."""
    nodes = locations.select(
        col("location_id").alias("node"), col("parent_location").alias("parent")
    )
    return ancestor_paths(nodes).withColumnsRenamed(
        {"node": "location_id", "ancestor": "ancestor_id"}
    )


def admin_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the district and province of every location under each of the three rules that reports use."""
    tree = with_ancestors(
        read_table(spark, data_dir, "locations"), ["up1", "up2", "up3"]
    )
    resolved = union_all(
        _select_areas(tree, rule).withColumn("rule", lit(rule.name))
        for rule in (FACILITY_FIRST, ZONE_FIRST, TAGGED_ONLY)
    )
    return resolved.select(
        "location_id",
        "rule",
        "facility_name",
        "district_id",
        "district_name",
        "province_id",
        "province_name",
    )


def location_export(
    spark: SparkSession, data_dir: str, leaf_tag: int = LocationTag.LOWEST_LEVEL
) -> DataFrame:
    """Export every lowest-level location with the uuid and name of its three nearest ancestors."""
    levels = ["ward", "district", "province"]
    leaves = with_ancestors(read_table(spark, data_dir, "locations"), levels).filter(
        has_tag(leaf_tag)
    )
    return leaves.withColumn("village", struct("uuid", "name")).select(
        *[
            col(f"{level}.{field}").alias(f"{level}_{suffix}")
            for level in ["village", *levels]
            for field, suffix in (("uuid", "id"), ("name", "name"))
        ]
    )


def location_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the location hierarchy to any depth, and label each chain as ending in a root, broken link or cycle."""
    locations = read_table(spark, data_dir, "locations")
    # If the farthest ancestor has a parent in the hierarchy, that parent was already visited, which means a cycle.
    end_status = (
        when(col("parent_location").isNull(), "root")
        .when(col("parent").isNull(), "broken")
        .otherwise("cycle")
    )
    ancestor_details = with_ancestors(locations, ["parent"]).select(
        col("location_id").alias("ancestor_id"),
        col("name").alias("ancestor_name"),
        end_status.alias("ending"),
    )
    paths = join_dimension(
        build_location_closure(locations), ancestor_details, "ancestor_id"
    )
    chain_ends = paths.groupBy("location_id").agg(
        max_by("ending", "distance").alias("chain_end")
    )
    return paths.join(chain_ends, "location_id").select(
        "location_id", "ancestor_id", "distance", "ancestor_name", "chain_end"
    )
