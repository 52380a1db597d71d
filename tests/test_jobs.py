"""Tests for batch jobs on small datasets: idempotency, failure recovery, late data and partition isolation."""

import logging
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bateia.dataset import SalesData
from bateia.jobs import compaction, layers, marts, merges, queries, refills, versions
from bateia.operators.guards import EmptyDatasetError, RowCountError
from bateia.operators.periods import Period
from bateia.plans.gold import compute_daily_kpis, get_gold_as_of
from bateia.plans.lookups import Lookups
from bateia.plans.silver import to_silver
from bateia.plans.star import HASHED_DIMENSIONS
from bateia.quality.bronze import extend_category_lookup
from bateia.quality.checks import (
    Limits,
    QualityGateError,
    reconcile_gold_with_silver,
    run_quality_gate,
)
from bateia.schemas import GOLD_COLUMNS, SILVER_COLUMNS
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

MON, TUE, WED = (date(2024, 1, day) for day in (15, 16, 17))
LOOKUPS = Lookups()


@pytest.fixture
def source(spark):
    """Provide a factory that registers the given sales as a Bronze temp view and returns the view name."""

    def create_view(*sales, **new_columns) -> str:
        df = make_bronze_df(spark, *sales).withColumns(
            {name: F.lit(value) for name, value in new_columns.items()}
        )
        df.createOrReplaceTempView("bronze_under_test")
        return "bronze_under_test"

    return create_view


def collect_units_by_date(gold: Table) -> dict:
    return dict(
        collect_rows(gold.read().groupBy("data").agg(F.sum("total_itens_vendidos")))
    )


def test_etl_logs_failure_and_writes_nothing_for_empty_source(lake, source, caplog):
    with pytest.raises(EmptyDatasetError, match="bronze_under_test"):
        layers.run_etl("nightly", source(), lake.silver, lake.gold, LOOKUPS)
    assert "nightly: failed" in caplog.text
    assert not Path(lake.root).exists()


def test_etl_recovers_from_failure_between_silver_and_gold_writes(
    lake, source, monkeypatch, caplog
):
    view_name = source(
        sale(MON),
        sale(MON),
        sale(ano=None, mes=None, dia=None),
        sale(TUE, quantidade=2**32),
    )
    inject_failure(
        monkeypatch, Table, "overwrite", lambda table, *_: table == lake.gold
    )
    with pytest.raises(Stopped):
        layers.run_etl("nightly", view_name, lake.silver, lake.gold, LOOKUPS)
    with caplog.at_level(logging.INFO, "bateia"):
        layers.run_etl("nightly", view_name, lake.silver, lake.gold, LOOKUPS)
    assert collect_rows(lake.silver.read(), "data", "quantidade") == [
        (MON, 1),
        (MON, 1),
        (TUE, None),
        (None, 1),
    ]
    assert collect_units_by_date(lake.gold) == {MON: 2, TUE: 2**32, None: 1}
    assert all(
        stage in caplog.text
        for stage in ("Reading Bronze", "Writing Silver", "Writing Gold", "finished")
    )


def test_quality_gate_fails_etl_before_gold_write(lake, source):
    view_name = source(sale(MON), sale(MON, uf_cliente="SP"))
    with pytest.raises(QualityGateError, match="invalid_states is 1$"):
        layers.run_etl(
            "nightly",
            view_name,
            lake.silver,
            lake.gold,
            LOOKUPS,
            limits=Limits(),
            today=TUE,
        )
    assert lake.silver.read().count() == 2 and not lake.gold.exists()
    layers.run_etl(
        "nightly",
        view_name,
        lake.silver,
        lake.gold,
        LOOKUPS,
        limits=Limits(max_invalid_states=1),
        today=TUE,
    )
    assert collect_units_by_date(lake.gold) == {MON: 2}


def test_quality_gate_reports_empty_layers_and_row_count_mismatch(spark):
    def get_failed_checks(bronze_df, silver_df):
        return collect_rows(
            run_quality_gate(bronze_df, silver_df, TUE).filter("NOT passed"),
            "check_name",
            "observed",
        )

    assert get_failed_checks(make_bronze_df(spark), make_silver_df(spark)) == [
        ("bronze_rows", 0),
        ("previous_day_rows", 0),
    ]
    assert get_failed_checks(
        make_bronze_df(spark, sale(), sale()), make_silver_df(spark, sale(MON))
    ) == [("row_count_difference", 1)]


def test_date_failing_quality_checks_is_removed_from_gold_but_kept_in_silver(
    spark, lake
):
    initial_sales = [sale(MON)] * 3 + [
        sale(MON, uf_cliente=None),
        sale(TUE),
        sale(ano=1),
    ]
    lake.silver.overwrite(make_silver_df(spark, *initial_sales))
    layers.publish_gold(lake.silver, lake.gold, lake.verdicts)
    assert collect_units_by_date(lake.gold) == {MON: 4, TUE: 1, None: 1}

    lake.silver.append(
        make_silver_df(
            spark,
            sale(MON, uf_cliente="?"),
            sale(ano=1, produto="?", categoria_produto=None),
        )
    )
    silver_files = list_data_files(lake.silver)
    layers.publish_gold(lake.silver, lake.gold, lake.verdicts)
    assert collect_units_by_date(lake.gold) == {TUE: 1}
    assert collect_rows(lake.verdicts.read()) == [
        (MON, 5, 0, 2, False, 0, None),
        (TUE, 1, 0, 0, True, 1, 100.0),
        (None, 2, 1, 0, False, 0, None),
    ]
    assert list_data_files(lake.silver) == silver_files


def test_empty_silver_does_not_overwrite_gold(spark, lake):
    lake.gold.overwrite(compute_daily_kpis(make_silver_df(spark, sale(MON))))
    lake.silver.overwrite(make_silver_df(spark))
    with pytest.raises(EmptyDatasetError):
        layers.publish_gold(lake.silver, lake.gold, lake.verdicts)
    assert collect_units_by_date(lake.gold) == {MON: 1}


def test_load_previous_day_includes_only_rows_received_before_2am_cutoff(
    spark, lake, source, caplog
):
    layers.store_layers(
        make_silver_df(spark, sale(MON), sale(TUE, quantidade=500)),
        lake.silver,
        lake.gold,
    )
    monday_files = [
        list_data_files(table)["data=2024-01-15"] for table in (lake.silver, lake.gold)
    ]
    view_name = source(
        sale(MON, quantidade=100),
        sale(TUE, quantidade=2, recebido_em=datetime(2024, 1, 17, 1, 59, 59)),
        sale(TUE, quantidade=40, recebido_em=datetime(2024, 1, 17, 2)),
    )
    for _ in range(2):
        assert layers.load_previous_day(view_name, lake.silver, lake.gold, LOOKUPS, WED)
    assert not layers.load_previous_day(
        view_name, lake.silver, lake.gold, LOOKUPS, date(2024, 1, 18)
    )

    assert "no rows for 2024-01-17" in caplog.text
    assert collect_units_by_date(lake.gold) == {MON: 1, TUE: 2}
    assert [
        list_data_files(table)["data=2024-01-15"] for table in (lake.silver, lake.gold)
    ] == monday_files


def test_load_arrivals_loads_late_sales_exactly_once(lake, source):
    arrival_times = [
        datetime(2024, 1, *parts) for parts in ((15, 2), (16, 1, 59), (16, 2), (17, 2))
    ]
    view_name = source(
        *(
            sale(MON, quantidade=10**i, recebido_em=received_at)
            for i, received_at in enumerate(arrival_times)
        )
    )
    for run_date in (WED, TUE, WED, date(2024, 1, 30)):
        layers.load_arrivals(view_name, lake.silver, lake.gold, LOOKUPS, run_date)
    assert (
        collect_units_by_date(lake.gold) == {MON: 111}
        and lake.silver.read().count() == 3
    )


def test_load_arrivals_prunes_bronze_partitions(spark, lake):
    days = [date(2024, 1, day) for day in range(10, 19)]
    bronze_df = make_bronze_df(
        spark, *(sale(day, recebido_em=datetime(2024, 1, day.day, 11)) for day in days)
    )
    lake.bronze.append(
        with_arrival_partition_columns(bronze_df, lake.bronze.partition_by)
    )
    # Corrupt the files in all other partitions so that the load fails if it reads any of them.
    for day in set(days) - {MON, TUE}:
        for path in Path(lake.bronze.location).glob(f"arrival_day={day}/part-*"):
            path.write_bytes(b"not Parquet")
    layers.load_arrivals(lake.bronze.name, lake.silver, lake.gold, LOOKUPS, TUE)
    assert collect_units_by_date(lake.gold) == {MON: 1}


@pytest.mark.parametrize("earlier", ["full load", "reload", "previous day"])
def test_load_arrivals_does_not_duplicate_rows_from_earlier_loads(
    lake, source, earlier
):
    def make_received_sale(day: date, hour: int, **overrides) -> dict:
        return sale(
            **{"on": MON, **overrides},
            recebido_em=datetime(day.year, day.month, day.day, hour),
        )

    sales = [
        make_received_sale(MON, 11),
        make_received_sale(MON, 11, ano=1),
        make_received_sale(MON, 12, on=date(2024, 1, 2)),
    ]
    load_args = (source(*sales), lake.silver, lake.gold, LOOKUPS)
    if earlier == "full load":
        layers.run_etl("full", *load_args)
    elif earlier == "reload":
        layers.reload_dates(*load_args, Period(MON))
    else:
        layers.load_previous_day(*load_args, TUE)
    source(*sales, make_received_sale(MON, 13), make_received_sale(TUE, 9))
    for run_date in (TUE, WED):
        layers.load_arrivals(*load_args, run_date)
    assert lake.silver.read().count() == 5
    assert collect_units_by_date(lake.gold) == {MON: 3, date(2024, 1, 2): 1, None: 1}


def test_repair_gold_rewrites_only_out_of_sync_partitions(spark, lake):
    lake.gold.overwrite(
        compute_daily_kpis(make_silver_df(spark, sale(MON), sale(TUE), sale(WED)))
    )
    lake.silver.overwrite(
        make_silver_df(spark, sale(MON), sale(TUE, preco_unitario=100.01), sale(ano=1))
    )
    monday_files = list_data_files(lake.gold)["data=2024-01-15"]
    assert set(layers.repair_gold(lake.silver, lake.gold)) == {TUE, WED, None}
    assert collect_rows(lake.gold.read(GOLD_COLUMNS)) == collect_rows(
        compute_daily_kpis(lake.silver.read())
    )
    assert list_data_files(lake.gold)["data=2024-01-15"] == monday_files
    assert layers.repair_gold(lake.silver, lake.gold) == []


def test_category_lookup_adds_only_products_with_known_majority_category(spark):
    categories_by_product = {
        "listed": ["B", "B"],
        "agreed": ["A", "A", "B", None, None, None],
        "split": ["A", "B"],
        "misspelt": ["a"],
        "never given": [None],
        " ": ["A"],
    }
    sales = (
        sale(produto=name, categoria_produto=category)
        for name, categories in categories_by_product.items()
        for category in categories
    )
    lookup_df = extend_category_lookup(
        make_bronze_df(spark, *sales), {"listed": "A", "unsold": "B"}
    )
    assert collect_rows(lookup_df, "produto", "categoria") == [
        ("agreed", "A"),
        ("listed", "A"),
        ("unsold", "B"),
    ]


@pytest.mark.parametrize("stopped_layer", ["silver", "gold"])
@pytest.mark.parametrize("step", ["replace_once", "_publish"])
def test_category_backfill_matches_full_load_and_rewrites_only_affected_partitions(
    spark, lake, source, monkeypatch, stopped_layer, step
):
    new_product, unknown_product = (
        {"produto": name, "categoria_produto": None} for name in ("Drone", "?")
    )
    tuesday_sales = [
        sale(TUE, **new_product),
        sale(TUE, produto="Drone"),
        sale(TUE, **unknown_product),
    ]
    sales = [sale(MON, **unknown_product), *tuesday_sales, sale(ano=1, **new_product)]
    layers.run_etl("nightly", source(*sales), lake.silver, lake.gold, LOOKUPS)
    monday_files = [
        list_data_files(table)["data=2024-01-15"] for table in (lake.silver, lake.gold)
    ]

    categories = {"Drone": "Eletrônicos"}
    inject_failure(
        monkeypatch,
        Table,
        step,
        lambda table, *_: table == getattr(lake, stopped_layer),
    )
    with pytest.raises(Stopped):
        refills.refill_categories(lake.silver, lake.gold, categories)
    refills.refill_categories(lake.silver, lake.gold, categories)

    expected_df = to_silver(
        make_bronze_df(spark, *sales), Lookups(categories=categories)
    )
    assert collect_rows(lake.silver.read(SILVER_COLUMNS)) == collect_rows(expected_df)
    assert collect_rows(lake.gold.read(GOLD_COLUMNS)) == collect_rows(
        compute_daily_kpis(expected_df)
    )
    assert [
        list_data_files(table)["data=2024-01-15"] for table in (lake.silver, lake.gold)
    ] == monday_files


def test_reload_includes_late_rows_and_drops_dates_missing_from_bronze(
    spark, lake, source, monkeypatch
):
    layers.store_layers(
        make_silver_df(spark, sale(MON), sale(TUE), sale(WED), sale(ano=1)),
        lake.silver,
        lake.gold,
    )
    view_name = source(
        sale(MON, quantidade=7),
        sale(TUE),
        sale(TUE, quantidade=4),
        sale(ano=1, quantidade=9),
    )
    inject_failure(
        monkeypatch, Table, "overwrite", lambda table, *_: table == lake.gold
    )
    with pytest.raises(Stopped):
        layers.reload_dates(
            view_name, lake.silver, lake.gold, LOOKUPS, Period(TUE, WED)
        )
    stale_df = reconcile_gold_with_silver(lake.silver.read(), lake.gold.read()).filter(
        "NOT in_sync"
    )
    assert collect_rows(stale_df, "data", "silver_units", "gold_units") == [(TUE, 5, 1)]

    layers.reload_dates(view_name, lake.silver, lake.gold, LOOKUPS, Period(TUE, WED))
    assert collect_units_by_date(lake.gold) == {MON: 1, TUE: 5, None: 1}
    assert collect_rows(lake.silver.partitions()) == [(MON,), (TUE,), (None,)]


def test_silver_schema_evolves_and_reload_preserves_new_columns(spark, lake, source):
    layers.load_silver(source(sale(MON)), lake.silver, LOOKUPS)
    old_files = list_data_files(lake.silver)["data=2024-01-15"]
    view_name = source(sale(MON), sale(TUE), Cupom="DEZ")
    for _ in range(2):
        layers.append_with_new_columns(
            "batch", spark.table(view_name), lake.silver, LOOKUPS
        )
    assert old_files < list_data_files(lake.silver)["data=2024-01-15"]
    assert lake.silver.read(SILVER_COLUMNS).count() == 3

    layers.reload_dates(view_name, lake.silver, lake.gold, LOOKUPS, Period(TUE, TUE))
    assert collect_rows(lake.silver.read(), "data", "cupom") == [
        (MON, "DEZ"),
        (MON, None),
        (TUE, "DEZ"),
    ]


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, lake, monkeypatch
):
    null_key_fields = {"ano": 1, "produto": None, "categoria_produto": None}
    existing_sales = [
        sale(MON),
        sale(TUE),
        sale(TUE, produto="Tablet"),
        sale(**null_key_fields),
    ]
    new_sales = [
        sale(TUE, quantidade=None, id_venda=None),
        sale(WED),
        sale(**null_key_fields),
    ]
    lake.gold.overwrite(compute_daily_kpis(make_silver_df(spark, *existing_sales)))
    monday_files = list_data_files(lake.gold)["data=2024-01-15"]

    inject_failure(monkeypatch, Table, "_refresh")
    with pytest.raises(Stopped):
        merges.merge_into_gold(lake.gold, "batch", make_silver_df(spark, *new_sales))
    for _ in range(2):
        merges.merge_into_gold(lake.gold, "batch", make_silver_df(spark, *new_sales))

    assert collect_rows(lake.gold.read(GOLD_COLUMNS)) == collect_rows(
        compute_daily_kpis(make_silver_df(spark, *existing_sales, *new_sales))
    )
    assert collect_rows(
        merges.read_gold_with_merge_actions(lake.gold, "batch"),
        "data",
        "produto",
        "merge_action",
    ) == [
        (MON, "Notebook", "unchanged"),
        (TUE, "Notebook", "updated"),
        (TUE, "Tablet", "unchanged"),
        (WED, "Notebook", "inserted"),
        (None, None, "updated"),
    ]
    assert list_data_files(lake.gold)["data=2024-01-15"] == monday_files


def test_rollback_restores_selected_dates_on_retry_after_failure(
    spark, lake, monkeypatch
):
    gold = lake.gold
    gold_versions = lake.gold_versions
    gold.overwrite(compute_daily_kpis(make_silver_df(spark, sale(MON), sale(TUE))))
    versions.save_version(gold, gold_versions, "1")
    gold.overwrite(
        compute_daily_kpis(
            make_silver_df(
                spark,
                *(sale(day, quantidade=5) for day in (MON, TUE, WED)),
                sale(ano=1),
            )
        )
    )
    versions.save_version(gold, gold_versions, "1")

    with pytest.raises(LookupError):
        versions.roll_back(gold, gold_versions, "misspelt", Period(MON, WED))
    inject_failure(monkeypatch, Table, "_refresh")
    with pytest.raises(Stopped):
        versions.roll_back(gold, gold_versions, "1", Period(TUE, WED))
    versions.roll_back(gold, gold_versions, "1", Period(TUE, WED))
    assert collect_units_by_date(gold) == {MON: 5, TUE: 1, None: 1}
    assert collect_rows(
        versions.read_version(gold_versions, "1"), "data", "total_itens_vendidos"
    ) == [(MON, 1), (TUE, 1)]


def test_merging_rolled_back_batch_raises_until_gold_is_repaired(spark, lake):
    gold = lake.gold
    gold_versions = lake.gold_versions
    initial_df, rolled_back_df, unaffected_df = (
        make_silver_df(spark, sale(day)) for day in (MON, MON, WED)
    )
    merges.merge_into_gold(gold, "before", initial_df)
    versions.save_version(gold, gold_versions, "1")
    merges.merge_into_gold(gold, "undone", rolled_back_df)
    merges.merge_into_gold(gold, "elsewhere", unaffected_df)
    versions.roll_back(gold, gold_versions, "1", Period(MON, TUE))

    merges.merge_into_gold(gold, "before", initial_df)
    merges.merge_into_gold(gold, "elsewhere", unaffected_df)
    with pytest.raises(versions.RolledBackError, match="undone"):
        merges.merge_into_gold(gold, "undone", rolled_back_df)
    assert collect_units_by_date(gold) == {MON: 1, WED: 1}

    lake.silver.overwrite(initial_df.union(rolled_back_df).union(unaffected_df))
    layers.repair_gold(lake.silver, gold)
    merges.merge_into_gold(gold, "undone", rolled_back_df)
    assert collect_units_by_date(gold) == {MON: 2, WED: 1}


@pytest.fixture
def fragmented(spark, lake) -> Table:
    lake.silver.append(make_silver_df(spark, sale(WED)))
    for sale_id in range(3):
        lake.silver.append(
            make_silver_df(spark, sale(MON), sale(MON, id_venda=sale_id), sale(ano=1))
        )
    return lake.silver


def test_compaction_preserves_rows_and_skips_already_compact_partitions(fragmented):
    rows = collect_rows(fragmented.read())
    schema = fragmented.read().schema
    files = list_data_files(fragmented)
    assert collect_rows(compaction.compact(fragmented)) == [
        (MON, 3, 1),
        (WED, 1, 1),
        (None, 3, 1),
    ]
    assert (collect_rows(fragmented.read()), fragmented.read().schema) == (rows, schema)
    assert list_data_files(fragmented)["data=2024-01-17"] == files["data=2024-01-17"]


def test_compaction_splits_large_partition_of_identical_rows_into_multiple_files(
    spark, lake
):
    table = lake.table("copies", {"data": "date"})
    spark.range(400, numPartitions=40).select(
        F.lit("copy").alias("text")
    ).write.parquet(f"{table.location}/data={MON}")
    total_bytes = table.files().agg(F.sum("length")).first()[0]
    ((_, files_before, files_after),) = collect_rows(
        compaction.compact(table, target_bytes=total_bytes // 4 + 1)
    )
    assert files_before == 40 and 2 <= files_after <= 4 and table.read().count() == 400


def test_compaction_splits_highly_compressible_data_by_row_count(spark, lake):
    table = lake.table("copies", {"data": "date"})
    for day, files in ((MON, 40), (WED, 4)):
        duplicates_df = spark.range(40_000, numPartitions=files).select(
            F.lit("copy").alias("text")
        )
        duplicates_df.write.parquet(f"{table.location}/data={day}")
    assert collect_rows(compaction.compact(table, target_rows=10_000)) == [
        (MON, 40, 4),
        (WED, 4, 4),
    ]
    rows_per_file = [
        row_count
        for (row_count,) in collect_rows(
            table.read().groupBy("_metadata.file_path").count(), "count"
        )
    ]
    assert sum(rows_per_file) == 80_000 and max(rows_per_file) < 11_000

    files = list_data_files(table)
    compaction.compact(table, target_rows=10_000)
    assert list_data_files(table) == files


def test_compaction_of_unpartitioned_table_recovers_from_failure(
    spark, lake, monkeypatch
):
    table = lake.table("log")
    assert collect_rows(compaction.compact(table)) == []
    for start in range(0, 30, 10):
        table.append(spark.range(start, start + 10, numPartitions=2))
    assert collect_rows(compaction.compact(table)) == [(6, 1)]
    table.append(spark.range(30, 40, numPartitions=2))
    inject_failure(monkeypatch, Table, "_publish")
    with pytest.raises(Stopped):
        compaction.compact(table)
    assert collect_rows(compaction.compact(table)) == [(1, 1)]
    assert collect_rows(table.read()) == [(i,) for i in range(40)]


def test_compaction_rejects_table_directory_with_unrelated_files(spark, lake):
    table = lake.table("log")
    table.append(spark.range(10, numPartitions=2))
    spark.range(1).write.parquet(f"{table.location}/other")
    with pytest.raises(ValueError, match="not part of"):
        compaction.compact(table)
    assert spark.read.parquet(f"{table.location}/other").count() == 1


def test_compaction_keeps_original_files_on_row_count_mismatch(fragmented, monkeypatch):
    files = list_data_files(fragmented)
    original_check = compaction._require_same_counts
    monkeypatch.setattr(
        compaction,
        "_require_same_counts",
        lambda old_df, new_df, keys: original_check(old_df, new_df.distinct(), keys),
    )
    with pytest.raises(RowCountError):
        compaction.compact(fragmented)
    fragmented.finish_pending()
    assert list_data_files(fragmented) == files


def test_append_after_interrupted_compaction_is_preserved(
    spark, fragmented, monkeypatch
):
    inject_failure(monkeypatch, Table, "_publish")
    with pytest.raises(Stopped):
        compaction.compact(fragmented)
    fragmented.append(make_silver_df(spark, sale(MON)))
    compaction.compact(fragmented)
    assert collect_rows(fragmented.read().groupBy("data").count()) == [
        (MON, 7),
        (WED, 1),
        (None, 3),
    ]


def test_history_reconstructs_gold_as_of_any_date(spark, lake, odd_tables):
    sales_df = SalesData(spark, odd_tables).silver_with_arrival
    marts.load_gold_history(sales_df, lake.gold_history)
    for as_of_date in (date(2023, 2, 1), date(2024, 3, 14), date(2030, 1, 1)):
        received_df = sales_df.filter(F.to_date("recebido_em") <= as_of_date)
        assert collect_rows(
            get_gold_as_of(lake.gold_history.read(), as_of_date), *GOLD_COLUMNS[:4]
        ) == collect_rows(compute_daily_kpis(received_df), *GOLD_COLUMNS[:4])


def test_validation_quarantines_rows_failing_custom_rules(spark, lake):
    silver_df = make_silver_df(
        spark,
        sale(),
        sale(),
        sale(quantidade=None, canal_venda="Loja"),
        sale(canal_venda="Loja"),
    )
    rules = {
        "units": "quantidade > 0",
        "channel": "canal_venda = 'Site'",
        "id": "id_venda > 0",
    }
    failure_counts = marts.validate_rows(
        silver_df, lake.valid_lines, lake.quarantined_lines, rules
    )
    assert failure_counts == {"channel": 2, "id": 0, "units": 1}
    assert collect_rows(lake.quarantined_lines.read(), "failed_rules") == [
        ("channel",),
        ("channel,units",),
    ]
    assert collect_rows(
        lake.valid_lines.read(SILVER_COLUMNS).union(
            lake.quarantined_lines.read(SILVER_COLUMNS)
        )
    ) == collect_rows(silver_df)


def test_validating_period_leaves_other_partitions_unchanged(spark, lake):
    tables = (lake.valid_lines, lake.quarantined_lines)
    rules = {"units": "quantidade > 0"}
    marts.validate_rows(
        make_silver_df(spark, sale(MON), sale(TUE, quantidade=0)), *tables, rules
    )
    monday_files = list_data_files(lake.valid_lines)
    assert marts.validate_rows(
        make_silver_df(spark, sale(TUE)), *tables, rules, Period(TUE)
    ) == {"units": 0}
    assert (
        collect_rows(lake.valid_lines.read(), "data") == [(MON,), (TUE,)]
        and lake.quarantined_lines.read().isEmpty()
    )
    assert monday_files.items() <= list_data_files(lake.valid_lines).items()


def test_star_schema_join_reconstructs_silver(spark, lake, odd_tables):
    silver_df = SalesData(spark, odd_tables).silver
    marts.publish_star_schema(silver_df, lake)
    joined_df = lake.fact_sales.read().drop("data")
    for dimension in ("date", "customer", *HASHED_DIMENSIONS):
        joined_df = joined_df.join(
            getattr(lake, f"dim_{dimension}").read(), f"{dimension}_key"
        )
    columns = [name for name in SILVER_COLUMNS if name != "nome_cliente"]
    assert collect_rows(joined_df, *columns) == collect_rows(silver_df, *columns)


def test_storage_report_measures_on_disk_data(spark, given_tables):
    data_dir = str(given_tables / "sf0.001")
    report = {
        row.comparison: row
        for row in queries.layer_storage_report(spark, data_dir).collect()
    }
    dataset = SalesData(spark, data_dir)
    february_df = dataset.silver.filter(
        Period(date(2024, 2, 1), date(2024, 2, 29)).contains()
    )

    assert set(report) == {
        "file_format",
        "aggregation",
        "silver_pruning",
        "gold_pruning",
    }
    assert all(0 < row.bytes_saved < 1 for row in report.values())
    assert (
        report["aggregation"].baseline_rows,
        report["aggregation"].candidate_rows,
    ) == (2500, dataset.gold.count())
    assert report["silver_pruning"].candidate_rows == february_df.count()
    assert (
        report["silver_pruning"].candidate_files
        == february_df.select("data").distinct().count()
    )


def test_storage_report_csv_size_matches_written_csv(spark, given_tables, tmp_path):
    dataset = SalesData(spark, str(given_tables / "sf0.001"))
    dataset.bronze.coalesce(1).write.csv(
        str(tmp_path / "csv"),
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    report = (
        queries.layer_storage_report(spark, dataset.folder)
        .filter("comparison = 'file_format'")
        .first()
    )
    assert report.baseline_bytes == sum(
        path.stat().st_size for path in tmp_path.glob("csv/part-*")
    )
    assert report.candidate_bytes == Path(dataset.bronze_path).stat().st_size
