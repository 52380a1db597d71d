"""Merge a batch into an aggregate table, rewriting only the affected partitions."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.jobs.versions import require_not_rolled_back
from bateia.operators.skew import join_null_safe
from bateia.plans.gold import compute_daily_kpis, gold_kpi_aggregates
from bateia.schemas import GOLD_COLUMNS, GOLD_KEYS
from bateia.session import cached
from bateia.sources.tables import Table

log = logging.getLogger(__name__)

# Takes the existing rows of the affected partitions and the batch; returns those partitions' new contents.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def merge_once(
    table: Table, batch_id: str, batch_df: DataFrame, merge_fn: MergeFunction
) -> None:
    """Merge `batch_df` into `table` exactly once per `batch_id`, even if the job is interrupted at any point."""
    with cached(batch_df):
        # Also runs for a replayed batch, because a stream only commits its state if the whole batch is consumed.
        affected_partitions = batch_df.select(*table.partition_by).distinct().collect()
        if table.has_applied(batch_id):
            log.info("%s already holds batch %s", table.name, batch_id)
        elif not table.exists():
            table.append_once(batch_id, merge_fn(batch_df.limit(0), batch_df))
        elif affected_partitions:
            existing_df = table.read().filter(table.in_partitions(affected_partitions))
            table.replace_once(batch_id, merge_fn(existing_df, batch_df))


def upsert_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a `MergeFunction` that upserts on `keys`, for batches that carry the full new value of each key."""
    return lambda existing_df, batch_df: join_null_safe(
        existing_df, batch_df.select(*keys), keys, "left_anti"
    ).unionByName(batch_df)


def merge_into_gold(gold: Table, batch_id: str, sales_df: DataFrame) -> None:
    """Merge a batch of cleaned sales, new or late-arriving, into Gold without rereading earlier sales.

    Each row records the last batch that changed it in `merged_batch`, and in `merged_as` whether that batch
    inserted or updated it. Queries on Gold's six columns are not affected.
    """

    def merge_kpis(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        null_lineage = {
            name: F.lit(None).cast("string") for name in ("merged_batch", "merged_as")
        }
        combined_df = existing_df.unionByName(
            batch_df.withColumns({**null_lineage, "is_new": F.lit(True)}),
            allowMissingColumns=True,
        )
        in_batch = F.count("is_new") > 0
        in_existing = F.count("*") > F.count("is_new")
        action = F.when(in_batch & in_existing, "updated").when(in_batch, "inserted")
        return combined_df.groupBy(*GOLD_KEYS).agg(
            *gold_kpi_aggregates(),
            F.when(in_batch, batch_id)
            .otherwise(F.max("merged_batch"))
            .alias("merged_batch"),
            F.coalesce(action, F.max("merged_as")).alias("merged_as"),
        )

    if gold.has_applied(batch_id):
        require_not_rolled_back(gold, batch_id, sales_df)
    merge_once(gold, batch_id, compute_daily_kpis(sales_df), merge_kpis)


def add_to_layers(
    batch_id: str, sales_df: DataFrame, silver: Table, gold: Table
) -> None:
    """Append a batch of cleaned sales to Silver and merge it into Gold, each exactly once.

    Gold needs only a few of the columns, so rereading the batch is cheaper than caching it.
    """
    silver.append_once(batch_id, sales_df)
    merge_into_gold(gold, batch_id, sales_df)


def read_gold_with_merge_actions(gold: Table, batch_id: str) -> DataFrame:
    """Read Gold with each row's merge action in the latest batch, `batch_id`: `inserted`, `updated` or `unchanged`."""
    gold_df = gold.read()
    action = F.lit("unchanged")
    if "merged_batch" in gold_df.columns:
        action = F.when(
            F.col("merged_batch") == batch_id, F.col("merged_as")
        ).otherwise(action)
    return gold_df.select(*GOLD_COLUMNS, action.alias("merge_action"))
