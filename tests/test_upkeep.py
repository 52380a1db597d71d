"""Tests for compaction between runs of the incremental jobs that track changed files."""

from datetime import date, datetime

from bateia.jobs.after_load import publish_changed_dates
from bateia.jobs.changed_files import SilverLoadStats, load_changed_files
from bateia.jobs.upkeep import compact_layer
from bateia.plans.lookups import Lookups
from bateia.sources.arrivals import with_arrival_partition_columns
from tests.support import make_bronze_df, list_data_files, collect_rows, sale

MON, TUE = date(2024, 1, 15), date(2024, 1, 16)


def test_compaction_does_not_trigger_reprocessing_or_mask_changes(spark, lake):
    def append_to_bronze(*sales: dict) -> None:
        lake.bronze.append(
            with_arrival_partition_columns(
                make_bronze_df(spark, *sales), lake.bronze.partition_by
            )
        )

    def load_silver() -> SilverLoadStats:
        return load_changed_files(lake.bronze, lake.silver, Lookups())

    def publish_gold() -> frozenset:
        return publish_changed_dates(lake.silver, lake.gold, lake.verdicts).dates

    tuesday_sale = sale(TUE, recebido_em=datetime(2024, 1, 16, 11))
    for _ in range(2):
        append_to_bronze(sale(MON), sale(ano=24), tuesday_sale)
        load_silver()
    publish_gold()
    append_to_bronze(tuesday_sale)
    lake.silver.append(lake.silver.read().filter(f"data = '{TUE}'"))

    for layer in (lake.bronze, lake.silver):
        compact_layer(lake, layer)
        assert {len(names) for names in list_data_files(layer).values()} == {1}
    assert load_silver() == SilverLoadStats(
        new_files=1, rebuilt_dates=1
    ) and publish_gold() == {TUE}
    assert collect_rows(lake.gold.read(), "data", "total_itens_vendidos") == [
        (MON, 2),
        (TUE, 3),
        (None, 2),
    ]
