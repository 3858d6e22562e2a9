"""Joins against lookup tables, small or large."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit

from carelens.sources.storage import materialize, is_small_file_source, session_settings

BROADCAST_MAX_BYTES = 8 * 1024 * 1024
BROADCAST_MAX_FILES = 64

# Cap the Bloom filter size, since it uses one byte per key and is sent to every task.
BLOOM_MAX_KEYS = 32_000_000
_BLOOM_FILTER_CONF_PREFIX = "spark.sql.optimizer.runtime.bloomFilter"


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup's source files are small; otherwise let Spark choose the join strategy.

    Spark estimates a join's size as the product of its inputs, so it overestimates a lookup built from small tables
    and would shuffle the fact table before the actual size is known. The lookup must not have more rows than its
    source files have rows and array elements.
    """
    is_disabled = lookup.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if is_disabled or not is_small_file_source(
        lookup, BROADCAST_MAX_BYTES, BROADCAST_MAX_FILES
    ):
        return lookup
    return broadcast(lookup)


def skew_join(
    facts: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on columns of the same name, allowing skewed keys to be split across tasks.

    Adaptive query execution splits a skewed partition only if both inputs come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A lookup just aggregated by the join key violates the
    first condition, and a downstream aggregation by that key violates the second. Joining on an expression equivalent
    to the key forces dedicated shuffles for the join, at the cost of shuffling the aggregated lookup again.
    """
    return _join(facts, other, on, how, null_safe, lambda key: greatest(key, key))


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a dimension table with a broadcast join if it is small, falling back to a skew join."""
    lookup = broadcast_if_small(dimension)
    return (
        skew_join(facts, dimension, on, how)
        if lookup is dimension
        else _join(facts, lookup, on, how, False, col)
    )


def sparse_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Run a highly selective inner join, dropping unmatched fact rows at scan time instead of shuffling them.

    `lookup` must be materialized. If it is too large to broadcast, Spark builds a Bloom filter of its keys and applies
    it to the fact scan. Spark does this only if the lookup side has its own filter, here a key range predicate.
    That predicate is also pushed down to the fact table, so Parquet files outside the range are skipped.
    """
    key_count, min_key, max_key = lookup.agg(count(key), F.min(key), F.max(key)).first()
    expected_items = min(max(key_count, 1024), BLOOM_MAX_KEYS)
    bloom_conf = {
        "enabled": str(key_count <= BLOOM_MAX_KEYS),
        "creationSideThreshold": "1pb",
        "applicationSideScanSizeThreshold": "0",
        **dict.fromkeys(("expectedNumItems", "maxNumItems"), str(expected_items)),
        **dict.fromkeys(("numBits", "maxNumBits"), str(8 * expected_items)),
    }
    with session_settings(
        facts.sparkSession,
        {
            f"{_BLOOM_FILTER_CONF_PREFIX}.{name}": value
            for name, value in bloom_conf.items()
        },
    ):
        return materialize(
            facts.join(lookup.filter(col(key).between(min_key, max_key)), key)
        )


def _join(
    facts: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str,
    null_safe: bool,
    key_expr: Callable[[str], Column],
) -> DataFrame:
    key_aliases = {
        key: f"_other_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    if not null_safe:
        # Spark cannot infer IS NOT NULL through an expression, and null keys would skew a side that is not split.
        keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in key_aliases)
        other = other.filter(keys_not_null)
        facts = facts.filter(keys_not_null) if how in ("inner", "left_semi") else facts
    key_pairs = [
        (key_expr(left), key_expr(right)) for left, right in key_aliases.items()
    ]
    conditions = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    return facts.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def mark_matches(
    facts: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    name: str,
    null_safe: bool = False,
) -> DataFrame:
    """Add a boolean column indicating whether the row's join key exists in `other`. No rows are added or dropped."""
    distinct_keys = other.select(*on).distinct().withColumn(name, lit(True))
    return skew_join(facts, distinct_keys, on, null_safe=null_safe).withColumn(
        name, col(name).isNotNull()
    )
