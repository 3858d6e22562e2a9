"""The two stock reports: vaccine movements with provider and location, with and without quantities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode_outer, lit, lower

from carelens.codes import DEMO_USERNAME
from carelens.dimensions.places import ZONE_FIRST
from carelens.dimensions.staff import BLANK_NAME, get_workers_by_username
from carelens.functions.dates import local_time
from carelens.functions.text import recode
from carelens.operators.joins import join_dimension
from carelens.schedule import STOCK_TYPE_NAMES
from carelens.sources.sinks import export_csv, select_with_headers, replace_table
from carelens.sources.storage import resolve_output_dir
from carelens.sources.tables import read_tables

TABLE = "stock_movements"
EXPORT = "facility_stock_activity"
HANDLING_TABLE = "stock_handling"
HANDLING_EXPORT = "facility_stock_handling"

# Maps each report column to its CSV export header.
HEADERS = {
    "moved_at": "Date",
    "vaccine_type": "Vaccine type",
    "transaction_type": "Transaction Type",
    "value": "Value",
    "provider_id": "Provider ID",
    "provider_name": "Provider name",
    "location_name": "Location",
    "to_from": "To/From",
}
HANDLING_HEADERS = {
    column: HEADERS[column]
    for column in HEADERS
    if column not in ("transaction_type", "value")
}


def build_stock_report(
    stock_moves: DataFrame,
    staff: DataFrame,
    locations: DataFrame,
    keep_unknown: bool = False,
) -> DataFrame:
    """Build one row per distinct stock movement and provider team location.

    Tablets resend movements under new ids, so movements are deduplicated by value. As a result, two real movements
    with the same timestamp and values collapse into one. The demo account is excluded, as are unknown usernames
    unless `keep_unknown` is set.
    """
    movements = (
        stock_moves.withColumn("login", lower("providerid"))
        .filter(~col("login").eqNullSafe(DEMO_USERNAME))
        .select(
            "login",
            "date_created",
            "vaccine_type_id",
            "transaction_type",
            "value",
            "to_from",
        )
        .distinct()
    )
    return join_dimension(
        movements,
        _get_staff_locations(staff, locations),
        "login",
        "left" if keep_unknown else "inner",
    ).select(
        local_time(col("date_created")).alias("moved_at"),
        recode(col("vaccine_type_id"), STOCK_TYPE_NAMES, default="other").alias(
            "vaccine_type"
        ),
        "transaction_type",
        "value",
        "provider_id",
        "provider_name",
        ZONE_FIRST.display_name("name").alias("location_name"),
        "to_from",
    )


def build_stock_handling(
    stock_moves: DataFrame,
    staff: DataFrame,
    locations: DataFrame,
    keep_unknown: bool = False,
) -> DataFrame:
    """Build the stock report without quantities. A simultaneous receipt and issue remain two rows, even if identical."""
    without_quantity = stock_moves.withColumn("value", lit(None).cast("int"))
    return build_stock_report(without_quantity, staff, locations, keep_unknown).select(
        *HANDLING_HEADERS
    )


def _get_staff_locations(staff: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per worker and team location name, with a null name if the location is unknown."""
    assignments = get_workers_by_username(staff).select(
        "login",
        col("worker_id").alias("provider_id"),
        coalesce("worker_name", lit(BLANK_NAME)).alias("provider_name"),
        explode_outer("team_location_ids").alias("location_id"),
    )
    staff_locations = join_dimension(
        assignments, locations.select("location_id", "name"), "location_id"
    )
    return staff_locations.drop("location_id").distinct()


def publish_stock_report(report: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the table and its CSV export. The export name does not include a date."""
    published = replace_table(report, output_dir, TABLE)
    export_csv(select_with_headers(published, HEADERS), output_dir, EXPORT)
    return published


def stock_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_unknown: bool = False,
) -> DataFrame:
    """Publish the distinct vaccine stock movements with provider and location."""
    report = build_stock_report(
        *read_tables(spark, data_dir, "stock_moves", "staff", "locations"), keep_unknown
    )
    return publish_stock_report(report, resolve_output_dir(spark, output_dir))


def stock_activity_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_unknown: bool = False,
) -> DataFrame:
    """Publish the stock handling report: provider, vaccine, timestamp and location, without quantities."""
    output_dir = resolve_output_dir(spark, output_dir)
    report = build_stock_handling(
        *read_tables(spark, data_dir, "stock_moves", "staff", "locations"), keep_unknown
    )
    published = replace_table(report, output_dir, HANDLING_TABLE)
    export_csv(
        select_with_headers(published, HANDLING_HEADERS), output_dir, HANDLING_EXPORT
    )
    return published
