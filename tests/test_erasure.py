"""Tests for erasing customer PII after the retention period. All names are fictitious."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bateia.jobs.erasure import ErasureStats, LeftoverCopiesError, erase_expired
from bateia.jobs.marts import load_customers
from bateia.plans.lookups import Lookups
from bateia.sources.arrivals import with_arrival_partition_columns
from bateia.sources.tables import Table
from tests.support import (
    Stopped,
    make_bronze_df,
    list_data_files,
    collect_rows,
    sale,
    make_silver_df,
    inject_failure,
)

TODAY = date(2024, 3, 21)
CUTOFF = datetime(2023, 3, 22)
BEFORE_CUTOFF = CUTOFF - datetime.resolution
SALES = [
    sale(id_venda=1, id_cliente=1, nome_cliente="Expired", recebido_em=BEFORE_CUTOFF),
    sale(
        id_venda=2,
        id_cliente=1,
        nome_cliente="Expired",
        recebido_em=BEFORE_CUTOFF,
        ano=23,
    ),
    sale(id_venda=3, id_cliente=2, nome_cliente="Active", recebido_em=BEFORE_CUTOFF),
    sale(
        date(2023, 1, 1),
        id_venda=4,
        id_cliente=2,
        nome_cliente="Active",
        recebido_em=CUTOFF,
    ),
    sale(
        id_venda=5, id_cliente=None, nome_cliente="Expired", recebido_em=BEFORE_CUTOFF
    ),
    sale(id_venda=6, id_cliente=None, nome_cliente="Resent", recebido_em=BEFORE_CUTOFF),
    sale(id_venda=6, id_cliente=None, nome_cliente="Resent", recebido_em=CUTOFF),
]
ERASED = [
    (1, None, None, None),
    (2, None, None, None),
    (3, 2, "Active", "Santos"),
    (4, 2, "Active", "Santos"),
    (5, None, None, None),
    (6, None, "Resent", "Santos"),
    (6, None, None, None),
]


@pytest.fixture
def tables(spark, lake) -> tuple[Table, Table, Table]:
    lake.bronze.overwrite(
        with_arrival_partition_columns(
            make_bronze_df(spark, *SALES), lake.bronze.partition_by
        )
    )
    lake.silver.overwrite(make_silver_df(spark, *SALES))
    load_customers(lake.silver.read(), lake.customers)
    return lake.bronze, lake.silver, lake.customers


def assert_erased(bronze: Table, silver: Table, customers: Table) -> None:
    for layer in (bronze, silver):
        assert (
            collect_rows(
                layer.read(), "id_venda", "id_cliente", "nome_cliente", "cidade_cliente"
            )
            == ERASED
        )
    assert collect_rows(customers.read(), "id_cliente") == [(2,)]


def assert_erased_from_files(root_dir: str) -> None:
    for path in Path(root_dir).rglob("part-*.parquet"):
        for row in pq.ParquetFile(path).read().to_pylist():
            assert row["id_cliente"] != 1 and row.get("nome_cliente") != "Expired", path


def test_erasure_rewrites_only_affected_partitions_and_is_idempotent(lake, tables):
    bronze, silver, _ = tables
    bronze_files = list_data_files(bronze)
    silver_files = list_data_files(silver)
    assert erase_expired(*tables, Lookups(), TODAY) == ErasureStats(
        customers=1, bronze_rows=4, silver_rows=4
    )
    assert_erased(*tables)
    assert_erased_from_files(lake.root)
    assert (
        list_data_files(bronze)["arrival_day=2023-03-22"]
        == bronze_files["arrival_day=2023-03-22"]
    )
    assert list_data_files(silver)["data=2023-01-01"] == silver_files["data=2023-01-01"]

    files_before_rerun = sorted(Path(lake.root).rglob("part-*"))
    assert erase_expired(*tables, Lookups(), TODAY) == ErasureStats(0, 0, 0)
    assert sorted(Path(lake.root).rglob("part-*")) == files_before_rerun


@pytest.mark.parametrize("layer", ["silver", "bronze"])
def test_erasure_completes_on_retry_after_failure(lake, tables, monkeypatch, layer):
    inject_failure(
        monkeypatch,
        Table,
        "_publish",
        lambda table, change: table.name == getattr(lake, layer).name,
    )
    with pytest.raises(Stopped):
        erase_expired(*tables, Lookups(), TODAY)
    erase_expired(*tables, Lookups(), TODAY)
    assert_erased(*tables)
    assert_erased_from_files(lake.root)


def test_erasure_leaves_no_copies_after_customer_table_reload(lake, tables):
    load_customers(lake.silver.read(), lake.customers)
    for _ in range(2):
        erase_expired(*tables, Lookups(), TODAY)
    assert_erased(*tables)
    assert_erased_from_files(lake.root)


def test_erasure_leaves_no_copies_when_all_customers_expire(lake, tables):
    assert erase_expired(*tables, Lookups(), date(2030, 1, 1)).customers == 2
    assert lake.customers.read().isEmpty()
    assert_erased_from_files(lake.root)


def test_retired_files_from_earlier_runs_are_reported_but_not_deleted(lake, tables):
    lake.silver.replace_once("rewritten", lake.silver.read())
    retired_paths = collect_rows(lake.silver.retired_files(), "path")
    with pytest.raises(LeftoverCopiesError, match=r"silver_vendas/\.retired"):
        erase_expired(*tables, Lookups(), TODAY)
    assert_erased(*tables)
    assert retired_paths and retired_paths == collect_rows(
        lake.silver.retired_files(), "path"
    )
    assert lake.customers.retired_files().isEmpty()
