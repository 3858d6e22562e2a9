"""Generate substitute numbers for the server's records in plain SQL."""

from pyspark.sql import DataFrame, SparkSession

from carelens.functions.stored import random_between_defined
from carelens.privacy.secret import resolve_secret
from carelens.sources.sinks import replace_table
from carelens.sources.storage import resolve_output_dir
from carelens.sources.tables import read_table

_DRAWS = """
    SELECT record_id, range_name, low, high, random_between(low, high, range_name || ':' || record_id) AS value
    FROM {records}
    LATERAL VIEW stack(5,
        'register_number', 10000000, 99999999,
        'certificate', 10000, 99999,
        'national_id', 100000000, 999099999,
        'day_shift', -1, 1,
        'name_position', 1, nullif(length(first_name), 0)
    ) AS range_name, low, high
"""


def generate_substitutes(records: DataFrame) -> DataFrame:
    """Generate one value per record in each of five ranges, using the session's `random_between` function."""
    return records.sparkSession.sql(_DRAWS, records=records)


def draw_substitute_numbers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Write a random register number, certificate number, national id, day shift and name position per record."""
    with random_between_defined(spark, resolve_secret(secret, output_dir)):
        substitutes = generate_substitutes(read_table(spark, data_dir, "core_records"))
        return replace_table(
            substitutes, resolve_output_dir(spark, output_dir), "substitute_numbers"
        )
