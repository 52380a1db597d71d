"""Tests for the SCD Type 2 history of each customer's state (UF)."""

from datetime import date

import pytest

from bateia.jobs.states import update_state_history
from bateia.plans.customers import get_states_as_of
from bateia.sources.tables import Table
from tests.support import (
    Stopped,
    list_data_files,
    collect_rows,
    sale,
    make_silver_df,
    inject_failure,
)

JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE = (
    date(2023, month, 5) for month in range(1, 7)
)


def seen(
    customer_id: int, day: date, state: str, time: str | None = "10:00:00"
) -> dict:
    return sale(day, id_cliente=customer_id, uf_cliente=state, horario=time)


def test_late_sales_split_shift_and_remove_validity_periods_after_retry(
    spark, lake, monkeypatch
):
    initial_sales = [
        *(seen(1, day, "Bahia") for day in (JANUARY, MARCH)),
        seen(2, APRIL, "Acre"),
        seen(3, JANUARY, "Acre"),
        seen(3, MAY, "Bahia"),
        seen(4, JUNE, "Bahia"),
        seen(4, JUNE, "Acre", None),
    ]
    late_sales = [
        seen(1, FEBRUARY, "Acre"),
        seen(2, MARCH, "Acre"),
        seen(3, MAY, "Acre"),
        seen(3, JUNE, "no state"),
    ]
    days_table = lake.customer_days
    history_table = lake.state_history
    update_state_history(
        make_silver_df(spark, *initial_sales), days_table, history_table
    )
    june_files = list_data_files(history_table)["month=2023-06-01"]

    inject_failure(
        monkeypatch,
        Table,
        "_publish",
        lambda table, change: table.name == history_table.name,
    )
    with pytest.raises(Stopped):
        update_state_history(
            make_silver_df(spark, *late_sales), days_table, history_table
        )
    update_state_history(make_silver_df(spark, *late_sales), days_table, history_table)

    assert collect_rows(
        history_table.read(), "id_cliente", "valid_from", "valid_to", "estado"
    ) == [
        (1, JANUARY, FEBRUARY, "BA"),
        (1, FEBRUARY, MARCH, "AC"),
        (1, MARCH, None, "BA"),
        (2, MARCH, None, "AC"),
        (3, JANUARY, None, "AC"),
        (4, JUNE, None, "BA"),
    ]
    assert days_table.read().count() == 9
    assert list_data_files(history_table)["month=2023-06-01"] == june_files
    assert collect_rows(
        get_states_as_of(history_table.read(), FEBRUARY), "id_cliente", "estado"
    ) == [(1, "AC"), (3, "AC")]
