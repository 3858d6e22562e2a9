"""Session-scoped SQL UDFs.

They are defined in SQL, so Spark inlines them into the query plan and no Python worker is needed.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from carelens.functions.dates import DAY_FIRST_PATTERN, ISO_PATTERN
from carelens.functions.keyed import derive_key
from carelens.functions.text import DECIMAL_PATTERN

RANDOM_BETWEEN = "random_between"

# SQL equivalents of the functions in `dates` and of `text.to_number`, whose name would clash with a Spark built-in.
PARSER_UDFS = {
    "wall_time": f"""(text STRING) RETURNS TIMESTAMP_NTZ RETURN try_cast(
        if(text RLIKE r'{DAY_FIRST_PATTERN}',
           regexp_replace(text, r'{DAY_FIRST_PATTERN}', '$3-$2-$1'),
           regexp_extract(text, r'{ISO_PATTERN}', 0))
        AS TIMESTAMP_NTZ)""",
    "wall_date": "(text STRING) RETURNS DATE RETURN date(wall_time(text))",
    "read_number": f"""(text STRING) RETURNS DOUBLE
        RETURN try_cast(if(text RLIKE r'{DECIMAL_PATTERN}', text, NULL) AS DOUBLE)""",
    "age_months": """(birth DATE, seen DATE) RETURNS INT
        RETURN (year(seen) - year(birth)) * 12 + month(seen) - month(birth) - int(day(seen) < day(birth))""",
}


def register_parser_udfs(spark: SparkSession) -> list[str]:
    """Register SQL UDFs that parse the views' strings as the reports do, and return the newly registered names.

    `wall_time(text)`, `wall_date(text)` and `read_number(text)` return null for unparseable input, whereas a cast would
    fail or apply a time zone offset. `age_months(birth, seen)` counts completed months.
    """
    missing = [name for name in PARSER_UDFS if not spark.catalog.functionExists(name)]
    for name in missing:
        spark.sql(f"CREATE TEMPORARY FUNCTION {name}{PARSER_UDFS[name]}")
    return missing


@contextmanager
def readers_defined(spark: SparkSession) -> Iterator[None]:
    """Register the parser UDFs for the duration of a `with` block. Pre-existing UDFs are not dropped on exit."""
    with ExitStack() as stack:
        for name in register_parser_udfs(spark):
            stack.callback(spark.sql, f"DROP TEMPORARY FUNCTION {name}")
        yield


def register_random_between(spark: SparkSession, secret: str) -> None:
    """Create or replace the `random_between(low, high [, key])` SQL UDF.

    It returns a uniformly distributed integer from `low` to `high` inclusive, or null if either bound is null or `low`
    exceeds `high`. The result is deterministic for a given secret and key, including a null key. If the key is omitted,
    each call samples a new value. The UDF definition contains a key derived from the secret, never the secret itself.
    """
    digest = (
        f"sha2('{derive_key(secret, RANDOM_BETWEEN)}' || coalesce('=' || key, ''), 256)"
    )
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {RANDOM_BETWEEN}(low INT, high INT, key STRING DEFAULT uuid())
        RETURNS INT DETERMINISTIC
        COMMENT 'A uniform integer from low to high, which a key makes repeatable.'
        RETURN CASE WHEN low <= high
            THEN int(low + bigint(conv(left({digest}, 15), 16, 10)) % (bigint(high) - low + 1))
        END
    """)


def drop_random_between(spark: SparkSession) -> None:
    spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {RANDOM_BETWEEN}")


@contextmanager
def random_between_defined(spark: SparkSession, secret: str) -> Iterator[None]:
    """Register `random_between` for the duration of a `with` block. DataFrames built in it remain usable after exit."""
    register_random_between(spark, secret)
    try:
        yield
    finally:
        drop_random_between(spark)
