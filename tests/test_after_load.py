"""Tests for incremental quality checks and Gold publishing, covering results and partition pruning."""

from datetime import date
from pathlib import Path

import pytest

from bateia.jobs.after_load import publish_changed_dates, update_check_counts
from bateia.jobs.changed_dates import changed_dates
from bateia.jobs.layers import publish_gold
from bateia.operators.guards import EmptyDatasetError
from bateia.operators.periods import Days
from bateia.plans.gold import compute_daily_kpis
from bateia.quality import checks
from bateia.sources.tables import Table
from tests.support import (
    Stopped,
    list_data_files,
    forget,
    make_df,
    collect_rows,
    sale,
    make_silver_df,
    corrupt_partitions_except,
    inject_failure,
)

MON, TUE, WED, THU = (date(2024, 1, day) for day in (15, 16, 17, 18))
UNKNOWN_PRODUCT = {"produto": "?", "categoria_produto": None}
HISTORY = [sale(MON), sale(MON), sale(TUE), sale(WED, uf_cliente=None), sale(ano=1)]


@pytest.fixture
def job(spark, lake) -> tuple[Table, Table, Table]:
    lake.silver.overwrite(make_silver_df(spark, *HISTORY))
    return lake.silver, lake.gold, lake.verdicts


def units(gold: Table) -> dict:
    return dict(collect_rows(gold.read(), "data", "total_itens_vendidos"))


def collect_results(silver_df, weight_col: str | None = None) -> list[list[tuple]]:
    results = [
        checks.freshness(silver_df, WED, weight_col),
        checks.null_categories(silver_df, weight_col),
        checks.invalid_states(silver_df, weight_col),
        checks.count_layer_rows({"silver": silver_df}, weight_col),
        checks.run_quality_gate(silver_df, silver_df, WED, weight=weight_col),
    ]
    return [collect_rows(result) for result in results]


def test_incremental_publish_matches_full_refresh(spark, lake, job):
    assert publish_changed_dates(*job).dates == {MON, TUE, WED, None}
    monday_files = list_data_files(lake.gold)[f"data={MON}"]
    lake.silver.append(
        make_silver_df(
            spark, sale(ano=1, **UNKNOWN_PRODUCT), *[sale(WED)] * 3, sale(THU)
        )
    )
    lake.silver.overwrite(make_silver_df(spark), Days([TUE]).contains())

    assert publish_changed_dates(*job).dates == {TUE, WED, THU, None}
    assert (
        units(lake.gold) == {MON: 2, WED: 4, THU: 1}
        and list_data_files(lake.gold)[f"data={MON}"] == monday_files
    )
    full_gold = lake.table("full_gold", lake.gold.partition_by)
    full_verdicts = lake.table("full_verdicts")
    publish_gold(lake.silver, full_gold, full_verdicts)
    assert collect_rows(lake.gold.read()) == collect_rows(full_gold.read())
    assert collect_rows(lake.verdicts.read()) == collect_rows(full_verdicts.read())


def test_reads_only_changed_partitions_and_skips_writes_when_unchanged(
    spark, lake, job
):
    publish_changed_dates(*job)
    make_silver_df(spark, sale(TUE), sale(THU)).write.parquet(
        lake.silver.location, "append", "data"
    )
    for table in (lake.silver, lake.gold):
        corrupt_partitions_except(table, f"data={TUE}", f"data={THU}")
    assert publish_changed_dates(*job).dates == {TUE, THU}
    assert dict(collect_rows(lake.verdicts.read(), "data", "line_count")) == {
        MON: 2,
        TUE: 2,
        WED: 1,
        THU: 1,
        None: 1,
    }

    paths_before = sorted(Path(lake.root).rglob("*"))
    assert not publish_changed_dates(*map(forget, job)).dates
    assert sorted(Path(lake.root).rglob("*")) == paths_before


def test_unvalidated_write_is_reverted_and_rule_change_revalidates_all_dates(
    spark, lake, job
):
    publish_changed_dates(*job)
    lake.gold.append(compute_daily_kpis(make_silver_df(spark, sale(WED))))
    assert publish_changed_dates(*job).dates == {WED} and WED not in units(lake.gold)
    assert (
        len(publish_changed_dates(*job, max_null_share=1.0).dates) == 4
        and units(lake.gold)[WED] == 1
    )


@pytest.mark.parametrize(
    "written", ["gold_vendas_kpi", "gold_verdicts", "gold_vendas_kpi_listings"]
)
def test_rerun_completes_interrupted_publish(lake, job, monkeypatch, written):
    inject_failure(
        monkeypatch, Table, "_refresh", lambda table, _: table.name.endswith(written)
    )
    with pytest.raises(Stopped):
        publish_changed_dates(*job)
    publish_changed_dates(*job)
    assert units(lake.gold) == {MON: 2, TUE: 1, None: 1}
    assert collect_rows(lake.verdicts.read(), "data", "published") == [
        (MON, True),
        (TUE, True),
        (WED, False),
        (None, True),
    ]


def test_empty_silver_raises_and_preserves_gold(spark, lake, job):
    publish_changed_dates(*job)
    lake.silver.overwrite(make_silver_df(spark))
    with pytest.raises(EmptyDatasetError):
        publish_changed_dates(*job)
    assert units(lake.gold) == {MON: 2, TUE: 1, None: 1}


def test_concurrent_append_is_detected_by_next_run(spark, lake, job):
    with changed_dates(lake.silver, lake.gold):
        lake.silver.append(make_silver_df(spark, sale(TUE)))
    with changed_dates(lake.silver, lake.gold) as changed:
        assert changed.dates == {TUE}


def test_checks_on_incremental_counts_match_checks_on_silver(spark, lake, job):
    update_check_counts(lake.silver, lake.check_counts)
    late_sales = [
        sale(TUE, **UNKNOWN_PRODUCT),
        sale(TUE, **UNKNOWN_PRODUCT, uf_cliente="?"),
        sale(TUE, produto=None, categoria_produto=None),
    ]
    lake.silver.append(make_silver_df(spark, *late_sales))
    lake.silver.overwrite(make_silver_df(spark), Days([None]).contains())
    corrupt_partitions_except(lake.silver, f"data={TUE}")
    counts_df = update_check_counts(lake.silver, lake.check_counts)
    assert collect_results(counts_df, checks.LINE_COUNT) == collect_results(
        make_silver_df(spark, *HISTORY[:-1], *late_sales)
    )


def test_missing_silver_table_is_treated_as_empty(spark, lake):
    assert collect_results(
        update_check_counts(lake.silver, lake.check_counts), checks.LINE_COUNT
    ) == collect_results(make_silver_df(spark))


def test_preaggregation_collapses_valid_rows_and_keeps_distinct_violations(spark):
    valid_rows = [
        (TUE, category, product, code)
        for category in ("", "a")
        for product in "xy"
        for code in ("SP", "RJ")
    ]
    invalid_rows = [
        (TUE, None, product, code)
        for product in (None, "", "x")
        for code in (None, "", "TER", "SP", "RJ")
    ]
    silver_df = make_df(
        spark,
        "data date, categoria_produto string, produto string, uf_cliente string",
        valid_rows + invalid_rows,
    )
    assert checks.preaggregate_for_checks(silver_df).count() == 1 + 3 * 4
    assert collect_results(
        checks.preaggregate_for_checks(silver_df), checks.LINE_COUNT
    ) == collect_results(silver_df)
