"""Data quality gates that prevent a bad extract from replacing good tables.

A release is validated by comparing the metrics observed during its writes with those recorded for the published tables.
Validation therefore triggers no Spark job, regardless of table size.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from carelens.sources.catalog import StoredTable, find_published_table


class QualityGateError(ValueError):
    """Raised when new tables exceed the row loss or rule violation threshold."""


@dataclass(frozen=True)
class QualityGate:
    """Limits on the fraction of published rows lost (`max_loss`) and of new rows violating each rule (`max_broken`).

    By default everything passes.
    """

    max_loss: float = 1.0
    max_broken: float = 1.0

    def __post_init__(self) -> None:
        if not (0 <= self.max_loss <= 1 and 0 <= self.max_broken <= 1):
            raise ValueError("max_loss and max_broken are shares from 0 to 1.")

    def require_passing(
        self, root: str, staged_tables: Mapping[str, StoredTable]
    ) -> None:
        """Raise a `QualityGateError` listing all failures if any table staged for `root` fails the gate."""
        failures = [
            failure
            for name, table in staged_tables.items()
            for failure in self._objections(root, name, table)
        ]
        if failures:
            raise QualityGateError("; ".join(failures))

    def _objections(self, root: str, name: str, table: StoredTable) -> Iterator[str]:
        new = table.latest
        old = None if new.adds else find_published_table(table.spark, root, name)
        if (
            old
            and old.row_count
            and (old.row_count - new.row_count) / old.row_count > self.max_loss
        ):
            yield f"{name} would shrink from {old.row_count} to {new.row_count} rows"
        for rule, count in new.broken_rules.items():
            if count and count / new.row_count > self.max_broken:
                yield f"{count} of {new.row_count} rows of {name} break {rule}"
