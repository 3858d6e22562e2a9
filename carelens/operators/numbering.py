"""Global row numbers and dense ranks without a single-partition sort."""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    to_json,
    when,
)

from carelens.sources.storage import materialize

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33

# Row count, rank count, first key and last key per range partition. Only this is collected, regardless of table size.
_RangeTotals = dict[int, Sequence]


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    row_number: str,
    dense_rank: str | None = None,
    tie_break: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Add a 1-based row number ordered by `order` then `tie_break`, and optionally a dense rank by `order` alone.

    Sorts ascending with nulls last. One shuffle splits the table into range partitions of similar size. Each partition
    is deduplicated if `distinct` is set, numbered locally, then offset by the totals of the preceding partitions. Equal
    `order` values can span partitions, so a frequent value causes no skew if `tie_break` distinguishes its rows.
    """
    sort_cols = [asc_nulls_last(column) for column in (*order, *tie_break)]
    partitioned_df = df.repartitionByRange(*sort_cols)
    sorted_df = (
        partitioned_df.distinct() if distinct else partitioned_df
    ).sortWithinPartitions(*sort_cols)
    sorted_df = sorted_df.withColumn("_place", monotonically_increasing_id())

    # Range bounds come from a sample, so the totals and the rows must be read from the same computation.
    sorted_df, totals = (
        _materialise_ranked(sorted_df, order)
        if dense_rank
        else _materialise_unranked(sorted_df, order)
    )
    row_offsets, rank_offsets = _range_offsets(totals)
    number_cols = {row_number: col("_row") + _lookup_range_offset(row_offsets)}
    if dense_rank:
        number_cols[dense_rank] = col("_rank") + _lookup_range_offset(rank_offsets)
    return sorted_df.select(
        *df.columns, *[expr.alias(name) for name, expr in number_cols.items()]
    )


def _with_range_and_row(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_range": shiftright("_place", _ROW_BITS).cast("int"),
            "_row": col("_place") % (1 << _ROW_BITS) + 1,
        }
    )


def _materialise_unranked(
    df: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, _RangeTotals]:
    """Materialize the rows, then scan them to compute per-partition totals."""
    df = _with_range_and_row(materialize(df.withColumn("_rank", lit(0))))
    key = struct(*order)
    summary = df.groupBy("_range").agg(
        F.max("_row"), F.max("_rank"), min_by(key, "_row"), max_by(key, "_row")
    )
    return df, {index: stats for index, *stats in summary.collect()}


def _materialise_ranked(
    df: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, _RangeTotals]:
    """Rank the rows within each partition and materialize them.

    Ranking flags each partition's last row, so the totals are collected as observed metrics during the write.
    """
    key = to_json(struct(*[col(column).cast("string") for column in order]))
    ranked_df = _with_range_and_row(
        df.withColumn("_ranked", _partition_dense_rank(key)).select("*", "_ranked.*")
    )
    bounds = Observation()
    row_stats = struct("_range", "_row", "_rank", key.alias("_key"))
    observed_df = ranked_df.observe(
        bounds,
        collect_list(when(col("_row") == 1, row_stats)).alias("first"),
        collect_list(when(col("_is_last"), row_stats)).alias("last"),
    )
    materialized_df = materialize(observed_df.select(*df.columns, "_rank"))
    first_keys = {index: first_key for index, _, _, first_key in bounds.get["first"]}
    totals = {
        index: (rows, ranks, first_keys[index], last_key)
        for index, rows, ranks, last_key in bounds.get["last"]
    }
    return _with_range_and_row(materialized_df), totals


def _partition_dense_rank(key: Column) -> Column:
    """Return each row's dense rank within its sorted partition, and whether it is the partition's last row.

    Uses a UDF because a window function would add another shuffle.
    """

    @arrow_udf("_rank bigint, _is_last boolean")
    def rank_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key, last_rank = None, 0
        for keys, next_keys in pairwise(chain(filter(len, batches), [None])):
            ranks = (
                keys.dictionary_encode().indices.to_numpy().astype(np.int64)
                + last_rank
                + (keys[0] != last_key)
            )
            last_key, last_rank = keys[-1], ranks[-1]
            is_last = np.append(np.zeros(len(keys) - 1, bool), next_keys is None)
            yield pa.StructArray.from_arrays([ranks, is_last], ["_rank", "_is_last"])

    return rank_batches.asNondeterministic()(key)


def _range_offsets(totals: _RangeTotals) -> tuple[list[int], list[int]]:
    """Return the cumulative row and rank offsets for each range partition."""
    row_offsets, rank_offsets = ([0] * (max(totals, default=0) + 1) for _ in range(2))
    total_rows, total_ranks, previous_key = 0, 0, None
    for index, (rows, ranks, first_key, last_key) in sorted(totals.items()):
        continues_rank = first_key == previous_key
        row_offsets[index], rank_offsets[index] = (
            total_rows,
            total_ranks - continues_rank,
        )
        total_rows = total_rows + rows
        total_ranks = rank_offsets[index] + ranks
        previous_key = last_key
    return row_offsets, rank_offsets


def _lookup_range_offset(offsets: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col("_range")
    ]
