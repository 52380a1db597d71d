"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from datetime import date

import pytest

from bateia.cli import discover_queries
from bateia.dataset import SalesData
from bateia.operators.cooccurrence import shared_baskets
from bateia.operators.periods import Period
from bateia.plans.gold import compute_daily_kpis
from bateia.plans.silver import filter_bronze_by_sale_date
from bateia.quality import checks
from bateia.reports import products, sales
from bateia.reports.refresh import refresh_reports
from bateia.session import (
    new_scratch_path,
    scratch_scope,
    session_settings,
    get_checkpoint_dir,
)
from bateia.sources.files import Folder
from tests.support import get_physical_plan, collect_rows, sale, make_silver_df

TODAY = date(2024, 3, 21)


@pytest.fixture
def data(spark, odd_tables):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    with session_settings(spark, settings):
        yield SalesData(spark, odd_tables)


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_silver_has_no_shuffles_and_gold_has_one(data):
    assert (count_shuffles(data.silver), count_shuffles(data.gold)) == (0, 1)
    assert "Python" not in get_physical_plan(data.gold)


def test_report_prunes_unused_columns_and_lookups(data):
    plan = get_physical_plan(sales.ticket_by_channel(data.silver, TODAY))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        *("id_venda", "canal_venda", "quantidade", "preco_unitario"),
        *("ano", "mes", "dia"),
    }


def test_daily_filter_is_pushed_down_to_bronze_scan(data):
    plan = get_physical_plan(
        filter_bronze_by_sale_date(data.bronze, Period.previous_day(TODAY))
    )
    assert re.search(r"PushedFilters: \[.*EqualTo\(ano,2024\).*EqualTo\(mes,3\)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "top_products_this_month",
        "daily_revenue_by_region",
        "average_ticket_by_channel",
        "check_freshness",
    ],
)
def test_builtin_report_date_filters_are_pushed_down_to_bronze_scan(spark, data, name):
    plan = get_physical_plan(discover_queries()[name](spark, data.folder))
    assert re.search(r"PushedFilters: \[.*EqualTo\(ano,2024\).*\(mes,\d\)", plan)


def test_rankings_apply_limit_before_shuffle(data):
    assert "TakeOrderedAndProject" in get_physical_plan(
        sales.top_products(data.gold, TODAY)
    )
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(products.get_top_products_by_state(data.silver)),
    )


def test_date_filtered_reports_prune_partitions(spark, lake):
    days = [date(2023, 5, 1), date(2024, 1, 31), date(2024, 2, 20), date(2024, 3, 20)]
    lake.silver.overwrite(make_silver_df(spark, *map(sale, days), sale(ano=1)))
    lake.gold.overwrite(compute_daily_kpis(lake.silver.read()))
    days_by_report = {
        sales.top_products(lake.gold.read(), TODAY): days[3:],
        sales.revenue_by_region(
            lake.silver.read(), Period(date(2024, 1, 1), date(2024, 1, 31))
        ): days[1:2],
        sales.ticket_by_channel(lake.silver.read(), TODAY): days[2:],
        checks.freshness(lake.silver.read(), TODAY): days[3:],
    }
    for report_df, expected_days in days_by_report.items():
        assert sorted(
            re.search(r"data=([^/]+)", path)[1] for path in report_df.inputFiles()
        ) == list(map(str, expected_days))

    refresh_df = refresh_reports(
        lake.silver, lake.gold, TODAY, Period(date(2024, 1, 1), date(2024, 1, 31))
    )
    scanned_partitions = {
        re.search(r"/(silver|gold)\w+/data=([^/]+)", path).groups()
        for path in refresh_df.inputFiles()
    }
    assert scanned_partitions == {
        ("gold", str(days[3])),
        *(("silver", str(day)) for day in days[1:]),
    }
    assert collect_rows(refresh_df, "report", "data") == [
        ("average_ticket_by_channel", None),
        ("check_freshness", None),
        ("daily_revenue_by_region", days[1]),
        ("top_products_this_month", None),
    ]


def test_checkpoint_dir_uses_session_config(spark, tmp_path):
    get_checkpoint_dir(spark)
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert get_checkpoint_dir(spark) == str(tmp_path)


def test_scratch_scope_deletes_only_directories_created_within_it(spark):
    unscoped_dir = Folder(spark, new_scratch_path(spark))
    with scratch_scope(spark):
        scoped_dir = Folder(spark, new_scratch_path(spark))
        for folder in (scoped_dir, unscoped_dir):
            folder.touch("rows")
    assert unscoped_dir.has("rows") and not scoped_dir.has("rows")


def test_products_below_min_support_are_pruned_before_pairing(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        products,
        "shared_baskets",
        lambda df, min_count: captured_dfs.append(df) or shared_baskets(df, min_count),
    )
    rows = [
        sale(id_venda=sale_id, id_produto=item)
        for sale_id in range(3)
        for item in (1, 2, 10 + sale_id)
    ]
    assert products.compute_association_rules(make_silver_df(spark, *rows)).count() == 2
    assert {row.item for row in captured_dfs[0].collect()} == {1, 2}
