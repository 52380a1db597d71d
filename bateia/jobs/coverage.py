"""Track an arrival-time high-water mark per Silver date, so that the arrival-based load only appends later rows.

A load that overwrites dates includes their rows regardless of arrival time. It records those dates and the latest
arrival it included in a journal note. The most recent note for a date takes precedence.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from itertools import dropwhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.functions.dates import timestamp_ntz_literal
from bateia.operators.periods import Days, Period
from bateia.schemas import RECEIVED_AT
from bateia.sources.arrivals import filter_by_arrival_days
from bateia.sources.tables import Table

_TOPIC = "coverage"
_ALL_DATES, _NULL_DATE = "", "null"


@contextmanager
def covering(
    silver: Table,
    bronze: DataFrame,
    period: Period | Days | None = None,
    *,
    newest_day: date | None = None
) -> Iterator[DataFrame]:
    """Yield `bronze` bounded by its latest arrival, then record that high-water mark once the block succeeds.

    Use this around a block that overwrites `period` (or all) of Silver with the yielded rows.
    If Bronze's latest arrival day is passed as `newest_day`, only that day is scanned to find the latest arrival.
    """
    high_water_mark = None
    if RECEIVED_AT in bronze.columns:
        high_water_mark = (
            newest_day
            and _get_latest_arrival(filter_by_arrival_days(bronze, [newest_day]))
            or _get_latest_arrival(bronze)
        )
    if high_water_mark is None:
        yield bronze
    else:
        yield bronze.filter(
            F.coalesce(
                F.col(RECEIVED_AT).try_cast("timestamp_ntz")
                <= timestamp_ntz_literal(high_water_mark),
                F.lit(True),
            )
        )
    for date_range in _to_date_ranges(period):
        silver.journal.add_note(_TOPIC, *date_range, high_water_mark or datetime.min)


def is_uncovered(silver: Table, since: datetime) -> Column:
    """Return whether a cleaned row arrived after its date's high-water mark, for rows received from `since` on."""
    notes = [note.fields for note in silver.journal.notes(_TOPIC)]
    relevant_notes = list(
        dropwhile(lambda note: datetime.fromisoformat(note[2]) < since, notes)
    )
    uncovered = F.when(F.lit(False), True)
    for start, end, high_water_mark in reversed(relevant_notes):
        uncovered = uncovered.when(
            _is_in_date_range(start, end),
            F.col(RECEIVED_AT)
            > timestamp_ntz_literal(datetime.fromisoformat(high_water_mark)),
        )
    return uncovered.otherwise(True)


def _get_latest_arrival(bronze: DataFrame) -> datetime | None:
    return bronze.agg(F.max(F.col(RECEIVED_AT).try_cast("timestamp_ntz"))).first()[0]


def _to_date_ranges(period: Period | Days | None) -> list[tuple]:
    if period is None:
        return [(_ALL_DATES, _ALL_DATES)]
    if isinstance(period, Period):
        return [(period.start, period.end or date.max)]
    return [(date_range.start, date_range.end) for date_range in period.periods()] + [
        (_NULL_DATE, _NULL_DATE)
    ] * (None in period.dates)


def _is_in_date_range(start: str, end: str) -> Column:
    if start == _ALL_DATES:
        return F.lit(True)
    if start == _NULL_DATE:
        return F.col("data").isNull()
    return Period(date.fromisoformat(start), date.fromisoformat(end)).contains()
