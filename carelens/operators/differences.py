"""Row- and column-level diffs between two snapshots of a table.

The snapshots are aggregated together rather than joined, so nulls compare equal and heavily duplicated rows are
reduced by partial aggregation in each task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    assert_true,
    col,
    first,
    greatest,
    inline_outer,
    lit,
    struct,
    when,
)

from carelens.operators.rows import union_all

COUNT_DELTA = "_copies_gained"


def net_changes(deltas: DataFrame) -> DataFrame:
    """Sum `COUNT_DELTA` over identical rows, and keep those with a non-zero total."""
    columns = [name for name in deltas.columns if name != COUNT_DELTA]
    return (
        deltas.groupBy(*columns)
        .agg(F.sum(COUNT_DELTA).alias(COUNT_DELTA))
        .filter(col(COUNT_DELTA) != 0)
    )


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between the snapshots, with `COUNT_DELTA` (new minus old).

    A column missing from one snapshot is treated as null in that snapshot.
    """
    return net_changes(
        union_all(
            [new.withColumn(COUNT_DELTA, lit(1)), old.withColumn(COUNT_DELTA, lit(-1))]
        )
    )


def value_changes(changes: DataFrame, key: str) -> DataFrame:
    """Pair `row_changes` output by `key`, and return the old and new value of each changed column.

    `change` is added, removed or amended. Values are cast to strings, and null is a valid key. An added or removed row
    whose non-key columns are all null is listed once, with a null column name. The job fails if a key has multiple
    changed rows in the same snapshot.
    """
    columns = [name for name in changes.columns if name not in (key, COUNT_DELTA)]
    row = struct(key, *columns)
    delta = col(COUNT_DELTA)
    before = col("_old")
    after = col("_new")
    paired = changes.groupBy(key).agg(
        first(when(delta < 0, row), ignorenulls=True).alias("_old"),
        first(when(delta > 0, row), ignorenulls=True).alias("_new"),
        greatest(
            *[F.sum(greatest(signed_delta, lit(0))) for signed_delta in (delta, -delta)]
        ).alias("_most"),
    )
    paired = paired.filter(
        assert_true(col("_most") == 1, f"{key} does not tell the rows apart.").isNull()
    )

    def diff_column(name: str) -> Column:
        diff = struct(
            lit(name), before[name].cast("string"), after[name].cast("string")
        )
        return when(~before[name].eqNullSafe(after[name]), diff)

    diffs = array(*map(diff_column, columns)).cast(
        "array<struct<column_name string, old_value string, new_value string>>"
    )
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("amended")
    )
    return paired.select(
        key, change_type.alias("change"), inline_outer(array_compact(diffs))
    )
