"""Tests for the index mapping sale dates to arrival dates, covering its entries and partition pruning."""

from datetime import date, datetime
from pathlib import Path

import pytest
from bateia.operators.periods import Days, Period
from bateia.sources.tables import Table
from tests.support import sale

NEW_YEAR, MON, TUE, WED, LATE = (date(2024, 1, day) for day in (1, 15, 16, 17, 31))


def make_received_sale(arrival_date: date, sale_date: date | None, **overrides) -> dict:
    return sale(
        sale_date,
        recebido_em=datetime(
            arrival_date.year, arrival_date.month, arrival_date.day, 1
        ),
        **overrides,
    )


HISTORY = [
    make_received_sale(NEW_YEAR, TUE, quantidade=1),
    make_received_sale(MON, MON),
    make_received_sale(MON, None, ano=24),
    make_received_sale(TUE, TUE, quantidade=10),
    make_received_sale(WED, TUE, quantidade=100),
    make_received_sale(LATE, TUE, quantidade=1000),
]
INDEX_ENTRIES = [
    (MON, MON, 1),
    (TUE, NEW_YEAR, 1),
    (TUE, TUE, 1),
    (TUE, WED, 1),
    (TUE, LATE, 1),
    (None, MON, 1),
]


def partition_folders(*days: date) -> list[str]:
    return [f"arrival_day={day}" for day in days]


def test_dates_are_grouped_into_contiguous_periods():
    assert Days([TUE, None, LATE, MON, WED]).periods() == [
        Period(MON, WED),
        Period(LATE, LATE),
    ]
