"""Unique and not-null rules, which files cannot enforce by themselves."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, count_if


class KeyViolationError(ValueError):
    """A table's key is null or repeated."""


class RowCounter:
    """Counts rows, and those that break each rule, while `rows` is being written. That takes no job of its own.

    A rule is the condition on which a row breaks it. Asking for a count waits until the write has ended.
    """

    def __init__(
        self, rows: DataFrame, rules: Mapping[str, Column] | None = None
    ) -> None:
        self._observation = Observation()
        self._rules = rules or {}
        counts = [
            count_if(is_broken).alias(f"rule:{name}")
            for name, is_broken in self._rules.items()
        ]
        self.rows = rows.observe(self._observation, count("*").alias("rows"), *counts)

    @property
    def row_count(self) -> int:
        return self._observation.get["rows"]

    @property
    def broken_rules(self) -> dict[str, int]:
        return {name: self._observation.get[f"rule:{name}"] for name in self._rules}


def not_null_rules(*columns: str) -> dict[str, Column]:
    """A rule `<column>_not_null` for each column."""
    return {f"{column}_not_null": col(column).isNull() for column in columns}


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that several rows share, with their `row_count`. Keys that hold a null never collide."""
    counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("row_count"))
    )
    return counts.filter(col("row_count") > 1)


def require_primary_key(df: DataFrame, key: str) -> None:
    """Raise unless the column is unique and never null."""
    offender = (
        df.groupBy(key).count().filter(col(key).isNull() | (col("count") > 1)).first()
    )
    if offender:
        raise KeyViolationError(
            f"{key} must be unique and never null, but {offender[1]} rows have {offender[0]}"
        )
