"""Stateful processors for operations that Spark's built-in streaming operators cannot do without a watermark.

Timestamps are microseconds since 1970 in local time. A key's rows are unordered and may be numerous, so they are
aggregated incrementally, and only the state entries they affect are loaded.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Pickle the processors by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MICROS_PER_DAY = 86_400_000_000
RECEIPT_BOUNDS_SCHEMA = "uuid string, time_min bigint, time_max bigint"

_STATE_BUCKET_MICROS = 32 * MICROS_PER_DAY
# An event whose receipt is in the same chunk is never written to state.
_ROWS_PER_CHUNK = 200_000


class Session(NamedTuple):
    first: int
    last: int
    encounters: int
    oldest_visit: int

    def joined(self, other: "Session") -> "Session":
        return Session(
            *[agg(pair) for agg, pair in zip((min, max, sum, min), zip(self, other))]
        )

    def pages(self, margin: int = 0) -> range:
        return range(
            (self.first - margin) // _STATE_BUCKET_MICROS,
            (self.last + margin) // _STATE_BUCKET_MICROS + 1,
        )


SESSION_SCHEMA = ", ".join(f"{field} bigint" for field in Session._fields)


def combine_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate encounters by provider and time slot, so that high-volume providers shuffle few rows."""
    aggregations = list(zip(Session._fields, ("min", "max", "sum", "min")))
    for batch in batches:
        combined = (
            pa.table(batch).group_by(["provider_id", "slot"]).aggregate(aggregations)
        )
        yield from combined.rename_columns(batch.schema.names).to_batches()


def merge_sessions(sessions: Iterable[Session], gap: int) -> list[Session]:
    merged = []
    for session in sorted(sessions):
        if merged and session.first - merged[-1].last <= gap:
            merged[-1] = merged[-1].joined(session)
        else:
            merged.append(session)
    return merged


class SessionMerger(StatefulProcessor):
    """Maintains a provider's sessions, emitting new or updated ones and retracting those merged into another.

    Each session is stored under every time bucket (`page`) it overlaps, so that even very late rows find their adjacent
    sessions. A `slot` is no longer than the `gap`, so all rows in a slot belong to the same session.
    """

    STATE = "sessions"

    def __init__(self, gap: int) -> None:
        self._gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._pages = handle.getMapState(
            self.STATE, "page bigint", f"sessions array<struct<{SESSION_SCHEMA}>>"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: object
    ) -> Iterator[Row]:
        by_slot = {}
        for row in rows:
            incoming = Session(*row[-len(Session._fields) :])
            by_slot[row.slot] = (
                by_slot[row.slot].joined(incoming) if row.slot in by_slot else incoming
            )

        stored = {
            page: self._fetch(page)
            for page in {
                page for new in by_slot.values() for page in new.pages(self._gap)
            }
        }
        previous = set().union(*stored.values())
        current = set(merge_sessions([*previous, *by_slot.values()], self._gap))
        changed = current - previous
        removed = previous - current

        changed_by_page = defaultdict(list)
        for session in changed:
            for page in session.pages():
                changed_by_page[page].append(session)
        for page, sessions in changed_by_page.items():
            unchanged = (
                stored[page] if page in stored else self._fetch(page)
            ) - removed
            self._pages.updateValue(
                (page,), ([tuple(session) for session in (*unchanged, *sessions)],)
            )

        starts = {session.first for session in changed}
        for session in (
            *changed,
            *(session for session in removed if session.first not in starts),
        ):
            yield Row(
                provider_id=key[0], **session._asdict(), withdrawn=session in removed
            )

    def _fetch(self, page: int) -> set[Session]:
        stored = self._pages.getValue((page,))
        return {Session(*session) for session in stored[0]} if stored else set()


def combine_receipts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate to the first and last receipt per uuid and day before the shuffle, as only those affect matching."""
    for batch in batches:
        bounds = (
            pa.table(batch)
            .group_by(["uuid", "day"])
            .aggregate([("time", "min"), ("time", "max")])
        )
        yield from bounds.drop_columns("day").to_batches()


class ReceiptIndex:
    """Index of encounter receipt times by uuid and day.

    The match window of one day either side of an event covers its whole calendar day and part of both adjacent days,
    so the first and last receipt of each day are enough to determine a match.
    """

    def __init__(self, uuids: Iterable[str], times: Iterable[int]) -> None:
        self._ends = {}
        for uuid, time in zip(uuids, times):
            self.add(uuid, time)

    def add(self, uuid: str, time: int) -> bool:
        """Add a receipt and return whether it changed that day's bounds, in which case more events may match."""
        key = uuid, time // MICROS_PER_DAY
        bounds = self._ends.get(key, ())
        self._ends[key] = min([time, *bounds]), max([time, *bounds])
        return self._ends[key] != bounds

    def answer(self, uuid: str, time: int) -> bool:
        day = time // MICROS_PER_DAY
        if (uuid, day) in self._ends:
            return True
        return any(
            abs(time - bound) <= MICROS_PER_DAY
            for offset in (-1, 1)
            for bound in self._ends.get((uuid, day + offset), ())
        )

    def as_columns(self) -> tuple[list[str], list[int]]:
        receipts = [
            (uuid, bound)
            for (uuid, _), bounds in self._ends.items()
            for bound in set(bounds)
        ]
        return [uuid for uuid, _ in receipts], [bound for _, bound in receipts]


class ReceiptMatcher(StatefulProcessor):
    """Tracks events with no encounter received within a day, emitting new ones and retracting those matched later.

    Each input row ends with `FIELDS`. Rows with an `event_id` are events; the rest are receipts. Every grouping key and
    state access costs a JVM round trip, so one key covers many uuids, whose receipts are read and written together. Only
    unmatched events get their own state entries, which are scanned only when a receipt arrives for one of their uuids.
    """

    STATE = "open_events"
    FIELDS = ("uuid", "event_id", "event_type", "time")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._known = handle.getValueState(
            "receipts", "uuids array<string>, times array<bigint>, open array<string>"
        )
        self._open = handle.getMapState(
            self.STATE, "uuid string, event_id string", "event_type string, time bigint"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: object
    ) -> Iterator[Row]:
        uuids, times, open_uuids = self._known.get() or ([], [], [])
        receipts = ReceiptIndex(uuids, times)
        unmatched_uuids = set(open_uuids)
        needs_recheck = False

        while chunk := [
            row[-len(self.FIELDS) :] for row in islice(rows, _ROWS_PER_CHUNK)
        ]:
            for uuid, event_id, _, time in chunk:
                if (
                    event_id is None
                    and receipts.add(uuid, time)
                    and uuid in unmatched_uuids
                ):
                    needs_recheck = True
            for uuid, event_id, event_type, time in chunk:
                if event_id is not None and not receipts.answer(uuid, time):
                    self._open.updateValue((uuid, event_id), (event_type, time))
                    unmatched_uuids.add(uuid)
                    yield Row(
                        event_id=event_id,
                        uuid=uuid,
                        event_type=event_type,
                        time=time,
                        withdrawn=False,
                    )

        if needs_recheck:
            unmatched_uuids.clear()
            for (uuid, event_id), (event_type, time) in self._open.iterator():
                if receipts.answer(uuid, time):
                    self._open.removeKey((uuid, event_id))
                    yield Row(
                        event_id=event_id,
                        uuid=uuid,
                        event_type=event_type,
                        time=time,
                        withdrawn=True,
                    )
                else:
                    unmatched_uuids.add(uuid)
        self._known.update((*receipts.as_columns(), sorted(unmatched_uuids)))
