"""Ranges and sets of sale dates, expressed as filters that support partition pruning."""

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from bateia.functions.lists import null_safe_isin


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `start` to `end`, open-ended if `end` is None."""

    start: date
    end: date | None = None

    def __post_init__(self):
        if self.end is not None and self.end < self.start:
            raise ValueError(
                f"The period ends on {self.end}, before its start on {self.start}"
            )

    def __str__(self) -> str:
        return (
            f"{self.start} onwards"
            if self.end is None
            else f"{self.start} to {self.end}"
        )

    @classmethod
    def current_month(cls, today: date) -> "Period":
        """Return the period starting on the first of the current month, including future dates."""
        return cls(today.replace(day=1))

    @classmethod
    def previous_month(cls, today: date) -> "Period":
        """Return the full previous calendar month."""
        end = today.replace(day=1) - timedelta(days=1)
        return cls(end.replace(day=1), end)

    @classmethod
    def trailing_days(cls, today: date, days: int) -> "Period":
        """Return the period starting `days` days before `today`, including future dates."""
        return cls(today - timedelta(days=days))

    @classmethod
    def previous_day(cls, today: date) -> "Period":
        """Return the single-day period for the day before `today`."""
        yesterday = today - timedelta(days=1)
        return cls(yesterday, yesterday)

    @property
    def days(self) -> int:
        """The number of days in a closed period."""
        return (self.end - self.start).days + 1

    def whole_months(self) -> "Period":
        """Return the period expanded to calendar month boundaries."""
        end = self.end and self.end.replace(
            day=monthrange(self.end.year, self.end.month)[1]
        )
        return Period(self.start.replace(day=1), end)

    def extended_back(self, days: int) -> "Period":
        """Return the period with its start moved `days` days earlier."""
        return Period(self.start - timedelta(days=days), self.end)

    def contains(self, column: str = "data") -> Column:
        """Return a predicate for whether the date in `column` is in the period. Null dates never match."""
        day = F.col(column)
        return (
            day >= self.start if self.end is None else day.between(self.start, self.end)
        )

    def each_day(self) -> Column:
        """Return a column that explodes a closed period into one row per date."""
        if self.end is None:
            raise ValueError("An open period has no last day")
        return F.explode(F.sequence(F.lit(self.start), F.lit(self.end)))

    def may_contain_parts(self, year: Column, month: Column, day: Column) -> Column:
        """Return a pushdown predicate on the raw date parts that matches a superset of the period.

        Parquet can use this for data skipping, unlike a filter on a date computed from three columns.
        """
        start, end = self.start, self.end or date.max
        if (start.year, start.month) == (end.year, end.month):
            predicates = [
                (year == start.year)
                & (month == start.month)
                & _range_predicate(day, start.day, end.day)
            ]
            if start.day > 1:
                return predicates[0]
        elif start.year == end.year:
            predicates = [(year == start.year) & month.between(start.month, end.month)]
        else:
            predicates = [
                (year == start.year) & (month >= start.month),
                year.between(start.year + 1, end.year - 1),
                (year == end.year) & (month <= end.month),
            ]

        # A date with a null part resolves to the first of a month, with its first non-null part as the year.
        def in_year_range(part: Column) -> Column:
            return _range_predicate(part, start.year, end.year)

        predicates.append(in_year_range(year) & (month.isNull() | day.isNull()))
        predicates.append(year.isNull() & (in_year_range(month) | in_year_range(day)))
        return reduce(or_, predicates)


class Days:
    """A set of dates with the same filter interface as `Period`. It may have gaps and may include null."""

    def __init__(self, dates: Iterable[date | None]):
        self.dates = frozenset(dates)

    def __str__(self) -> str:
        return f"{len(self.dates)} dates"

    def periods(self) -> list[Period]:
        """Group consecutive dates into periods, excluding null."""
        indexed = enumerate(sorted(self.dates - {None}))
        runs = (
            [day for _, day in run]
            for _, run in groupby(indexed, lambda item: item[1].toordinal() - item[0])
        )
        return [Period(run[0], run[-1]) for run in runs]

    def contains(self, column: str = "data") -> Column:
        return null_safe_isin(column, self.dates)

    def may_contain_parts(self, year: Column, month: Column, day: Column) -> Column:
        """Return a pushdown predicate. If the set includes null, all rows match, since any date may fail to parse."""
        if not self.dates or None in self.dates:
            return F.lit(bool(self.dates))
        return Period(min(self.dates), max(self.dates)).may_contain_parts(
            year, month, day
        )


def _range_predicate(part: Column, low: int, high: int) -> Column:
    """Build a range predicate, preferring equality: it uses Parquet dictionary filtering, which tolerates outliers."""
    return part == low if low == high else part.between(low, high)
