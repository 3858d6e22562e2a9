"""Helpers for array columns that store a one-to-many relationship, ordered by source id.

Null arrays are treated as empty, and null entries as missing.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, get, lit, try_element_at

EntryPredicate = Callable[[Column], Column]


def is_active(entry: Column) -> Column:
    return entry["voided"] == 0


def entries(items: Column | str, predicate: EntryPredicate | None = None) -> Column:
    """Return the non-null entries that match the optional predicate. The resulting array is never null."""
    filtered = F.filter(
        items,
        lambda entry: (
            entry.isNotNull() & predicate(entry) if predicate else entry.isNotNull()
        ),
    )
    return coalesce(filtered, array())


def last_entry(items: Column | str, predicate: EntryPredicate | None = None) -> Column:
    """Return the most recently added entry that matches the optional predicate, or null if there is none."""
    return try_element_at(entries(items, predicate), lit(-1))


def first_entry(items: Column) -> Column:
    """Return the entry at index 0, or null if there is none."""
    return get(items, 0)
