"""Tests that micro-batch boundaries, late-arriving files and restarts do not affect streaming output."""

import json
import os
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bateia.dataset import SalesData
from bateia.jobs.compaction import compact
from bateia.plans.lookups import Lookups
from bateia.plans.sql import GOLD_DAILY_KPIS, SILVER_SALES
from bateia.schemas import BRONZE_SCHEMA, GOLD_COLUMNS, SILVER_COLUMNS, SOURCE_SCHEMA
from bateia.session import session_settings
from bateia.sources.journal import Journal
from bateia.sources.tables import Table
from bateia.streaming import layers, monitors
from bateia.streaming.customers import LiveCustomers, stream_customers, take_delivery
from bateia.streaming.runner import (
    Schedule,
    read_bronze_stream,
    start,
    await_termination,
)
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_matches_sql,
    list_data_files,
    forget,
    collect_rows,
    sale,
    inject_failure,
)

MON, TUE = date(2024, 1, 15), date(2024, 1, 16)
LOOKUPS = Lookups()


class LandingZone:
    """Write Bronze files to a landing directory and run streaming jobs on it, one file per micro-batch."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder / "landing"
        self.numbers = count(1)
        self.schedule = Schedule(str(folder / "progress"))
        self.folder.mkdir()

    def drop(self, *sales: dict, modified: int | None = None) -> None:
        file_number = next(self.numbers)
        path = self.folder / f"{file_number}.parquet"
        pq.write_table(make_arrow_table(sales, BRONZE_SCHEMA), path)
        os.utime(path, (modified or 1_700_000_000 + file_number,) * 2)

    def run(self, job, *args, **kwargs) -> None:
        stream_df = read_bronze_stream(self.spark, str(self.folder), files_per_batch=1)
        await_termination(job(stream_df, *args, self.schedule, **kwargs))

    def run_until_stopped(self, job, *args) -> None:
        with pytest.raises(StreamingQueryException, match="Stopped"):
            self.run(job, *args)


@pytest.fixture
def landing(spark, tmp_path):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    with session_settings(spark, settings):
        yield LandingZone(spark, tmp_path)


def test_streamed_layers_match_single_batch_run(spark, lake, landing, odd_tables):
    sales = pq.read_table(f"{odd_tables}/vendas_bronze.parquet").to_pylist()
    job = (
        layers.stream_to_gold,
        lake.silver,
        lake.gold,
        SalesData(spark, odd_tables).lookups,
    )
    landing.drop(*sales[:200])
    landing.drop(*sales[200:400])
    landing.run(*job)
    compact(lake.silver)
    landing.drop(*sales[400:], modified=1)
    landing.run(*job)
    assert_matches_sql(lake.silver.read(SILVER_COLUMNS), odd_tables, SILVER_SALES)
    assert_matches_sql(lake.gold.read(GOLD_COLUMNS), odd_tables, GOLD_DAILY_KPIS)


def test_failure_between_silver_and_gold_creates_no_duplicates(
    lake, landing, monkeypatch
):
    job = (layers.stream_to_gold, lake.silver, lake.gold, LOOKUPS)
    landing.drop(sale(MON), sale(TUE))
    landing.run(*job)
    monday_files = list_data_files(lake.gold)["data=2024-01-15"]

    landing.drop(sale(TUE, quantidade=2))
    inject_failure(monkeypatch, Table, "replace_once")
    landing.run_until_stopped(*job)
    landing.run(*job)
    assert lake.silver.read().count() == 3
    assert collect_rows(lake.gold.read(), "data", "total_itens_vendidos") == [
        (MON, 1),
        (TUE, 3),
    ]
    assert list_data_files(lake.gold)["data=2024-01-15"] == monday_files

    files_before = list_data_files(lake.silver), list_data_files(lake.gold)
    landing.run(*job)
    assert (list_data_files(lake.silver), list_data_files(lake.gold)) == files_before


def test_files_with_source_column_names_preserve_month(lake, landing):
    path = landing.folder / "source.parquet"
    source_table = make_arrow_table([sale(MON)], BRONZE_SCHEMA).drop_columns(
        "recebido_em"
    )
    pq.write_table(source_table.rename_columns(SOURCE_SCHEMA.names), path)
    os.utime(path, (86_400, 86_400))

    def copy_stream(stream_df, config):
        return start(
            stream_df,
            lambda batch_df, batch_id: lake.table("copy").append_once(
                batch_id, batch_df
            ),
            config,
        )

    landing.run(copy_stream)
    assert collect_rows(lake.table("copy").read()) == [
        tuple(sale(MON, recebido_em=datetime(1970, 1, 2)).values())
    ]


def test_stream_with_trigger_interval_stays_active(spark, lake, landing):
    stream_df = read_bronze_stream(spark, str(landing.folder))
    config = Schedule(landing.schedule.checkpoint, "100 milliseconds")
    landing.drop(sale(MON))
    query = layers.stream_to_gold(stream_df, lake.silver, lake.gold, LOOKUPS, config)
    try:
        query.processAllAvailable()
        assert query.isActive and collect_rows(lake.gold.read(), "qtd_pedidos") == [
            (1,)
        ]
    finally:
        query.stop()


def test_late_row_updates_customer_totals_without_reverting_latest_state(
    lake, landing, monkeypatch
):
    customers = LiveCustomers.of(lake)
    job = (stream_customers, customers, LOOKUPS)
    landing.drop(
        sale(TUE, id_cliente=1, uf_cliente="Pará"),
        sale(MON, id_cliente=2),
        sale(id_cliente=None),
    )
    landing.drop(
        sale(MON, id_cliente=1),
        sale(MON, id_cliente=2, horario="10:00:01", uf_cliente=None),
    )
    landing.drop(
        sale(TUE, id_cliente=1, uf_cliente="Acre"),
        sale(ano=1, id_cliente=3, quantidade=None),
    )
    inject_failure(
        monkeypatch,
        Journal,
        "mark_applied",
        lambda journal, change: change.id.endswith("-1"),
    )
    landing.run_until_stopped(*job)
    landing.run(*job)
    expected = [
        (1, "AC", TUE, 3, 300.0),
        (2, None, MON, 2, 200.0),
        (3, "SP", None, 1, None),
    ]
    assert collect_rows(lake.spark.table(customers.name)) == expected
    customers.fold()
    assert (
        collect_rows(lake.spark.table(customers.name)) == expected
        and customers.changes.read().count() == 3
    )


def test_sql_view_counts_each_customer_once_after_each_batch_and_restart(
    spark, lake, landing, monkeypatch
):
    customers = LiveCustomers.of(lake)
    snapshots = []
    upsert = LiveCustomers.upsert

    def count_by_state() -> dict:
        return dict(
            spark.sql(
                f"SELECT estado, count(*) FROM {customers.name} GROUP BY estado"
            ).collect()
        )

    monkeypatch.setattr(
        LiveCustomers,
        "upsert",
        lambda *args: upsert(*args) or snapshots.append(count_by_state()),
    )
    landing.drop(sale(MON, id_cliente=1), sale(MON, id_cliente=2))
    landing.drop(sale(TUE, id_cliente=1, uf_cliente="Pará"))
    landing.drop(sale(MON, id_cliente=1), sale(TUE, id_cliente=2, uf_cliente=None))
    landing.run(stream_customers, customers, LOOKUPS, batches_per_fold=2)
    assert snapshots == [{"SP": 2}, {"SP": 1, "PA": 1}, {"PA": 1, None: 1}]
    assert customers.changes.read().count() == 4

    spark.sql(f"DROP VIEW {customers.name}")
    forget(customers.changes)
    landing.run(stream_customers, customers, LOOKUPS)
    assert count_by_state() == snapshots[-1]


def test_each_delivery_is_logged_exactly_once_even_if_empty(lake, landing, monkeypatch):
    def process_delivery(delivery_id: int) -> None:
        stream_df = read_bronze_stream(
            lake.spark, str(landing.folder), files_per_batch=1
        )
        take_delivery(
            stream_df,
            LiveCustomers.of(lake),
            lake.customer_counts,
            delivery_id,
            LOOKUPS,
            landing.schedule,
        )

    process_delivery(1)
    landing.drop(sale(MON, id_cliente=1), sale(MON, id_cliente=2))
    inject_failure(
        monkeypatch,
        Journal,
        "mark_applied",
        lambda journal, change: change.id == "delivery-2",
    )
    with pytest.raises(Stopped):
        process_delivery(2)
    process_delivery(2)
    process_delivery(3)
    landing.drop(sale(TUE, id_cliente=1, uf_cliente="Pará"))
    process_delivery(4)
    assert collect_rows(lake.customer_counts.read()) == [
        (2, "SP", 2),
        (3, "SP", 2),
        (4, "PA", 1),
        (4, "SP", 1),
    ]


def test_customer_batch_write_size_does_not_grow_with_table_size(lake, landing):
    def measure_bytes_written(customer_ids: range) -> int:
        files_before = set(Path(lake.customer_changes.location).rglob("part-*"))
        landing.drop(*(sale(id_cliente=customer_id) for customer_id in customer_ids))
        landing.run(stream_customers, LiveCustomers.of(lake), LOOKUPS)
        return sum(
            path.stat().st_size
            for path in set(Path(lake.customer_changes.location).rglob("part-*"))
            - files_before
        )

    baseline_bytes = measure_bytes_written(range(200))
    measure_bytes_written(range(20_000))
    assert measure_bytes_written(range(200)) <= 1.05 * baseline_bytes


def test_deduplicates_across_batches_and_restarts(lake, landing, monkeypatch):
    job = (monitors.stream_channel_kpis, lake.channel_kpis)
    undated_sale = sale(ano=None, mes=None, dia=None, canal_venda=None, id_venda=None)
    landing.drop(sale(MON), sale(MON), undated_sale)
    # The last two rows are not duplicates: their raw values differ, even though cleaning sets those values to null.
    landing.drop(
        sale(MON, recebido_em=datetime(2030, 1, 1)),
        sale(MON, horario="x"),
        sale(MON, horario="y"),
    )
    inject_failure(
        monkeypatch,
        Journal,
        "mark_applied",
        lambda journal, change: change.id.endswith("-1"),
    )
    landing.run_until_stopped(*job)
    landing.drop(sale(MON, horario="y"), undated_sale, sale(TUE, quantidade=2))
    landing.run(*job)
    assert collect_rows(lake.channel_kpis.read().drop("month")) == [
        (MON, "Site", 3, 3, 300.0),
        (TUE, "Site", 1, 2, 200.0),
        (None, None, 1, 1, 100.0),
    ]


def test_quality_monitor_alerts_on_hourly_window_spanning_batches(
    lake, landing, caplog
):
    eleven_am = datetime(2024, 1, 15, 11)
    noon = datetime(2024, 1, 15, 12)
    landing.drop(
        sale(recebido_em=noon, horario=None), *[sale(recebido_em=eleven_am)] * 3
    )
    landing.drop(*[sale(recebido_em=eleven_am.replace(minute=59), uf_cliente="SP")] * 2)
    landing.run(
        monitors.stream_quality_monitor, lake.delivery_quality, LOOKUPS, min_lines=4
    )
    assert collect_rows(lake.delivery_quality.read().drop("month")) == [
        (eleven_am, 5, 0, 0, 2, 0, True),
        (noon, 1, 0, 1, 0, 0, False),
    ]
    assert "lost too many values in 1 hours" in caplog.text


def test_hourly_totals_allow_exactly_48_hours_of_lateness(lake, landing):
    job = (
        monitors.stream_hourly_totals,
        lake.hourly_revenue,
        lake.uncounted_lines,
        LOOKUPS,
    )
    event_time = datetime(2024, 1, 15, 10)
    cutoff = datetime(2024, 1, 17, 10)
    landing.drop(
        sale(MON, recebido_em=event_time),
        sale(date(2099, 12, 31)),
        sale(horario="9:05:03"),
    )
    landing.drop(sale(cutoff.date(), recebido_em=cutoff))
    landing.run(*job)
    landing.drop(
        sale(MON, recebido_em=cutoff),
        sale(MON, recebido_em=cutoff.replace(microsecond=1)),
    )
    landing.run(*job)
    assert collect_rows(lake.hourly_revenue.read().drop("month")) == [
        (event_time, "Site", 2, 200.0),
        (cutoff, "Site", 1, 100.0),
    ]
    assert collect_rows(lake.uncounted_lines.read(), "reason") == [
        ("future",),
        ("late",),
        ("undated",),
    ]


@pytest.mark.parametrize("order", [list, reversed])
def test_hourly_totals_are_complete_regardless_of_file_order(
    lake, landing, monkeypatch, order
):
    job = (
        monitors.stream_hourly_totals,
        lake.hourly_revenue,
        lake.uncounted_lines,
        LOOKUPS,
    )
    days = [MON, MON, date(2024, 2, 1), date(2024, 3, 2)]
    for day in order(days):
        received_at = datetime(day.year, day.month, day.day, 11)
        landing.drop(
            sale(day, horario="10:59:59", recebido_em=received_at),
            sale(date(2023, 1, 1), recebido_em=received_at),
        )
    inject_failure(
        monkeypatch,
        Journal,
        "mark_applied",
        lambda journal, change: change.id.endswith("-2"),
    )
    landing.run_until_stopped(*job)
    landing.run(*job)
    expected = [
        (datetime(day.year, day.month, day.day, 10), days.count(day))
        for day in days[1:]
    ]
    assert (
        collect_rows(lake.hourly_revenue.read(), "window_start", "line_count")
        == expected
    )
    assert collect_rows(lake.uncounted_lines.read(), "reason") == [("late",)] * 4
