"""Backfill categories in previously loaded layers after entries are added to the category lookup."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from bateia.jobs.logs import logged
from bateia.operators.lookups import Lookup
from bateia.plans.gold import roll_up
from bateia.plans.silver import with_categories
from bateia.quality.checks import lacks_category
from bateia.schemas import GOLD_KEYS
from bateia.sources.tables import Table

log = logging.getLogger(__name__)


def refill_categories(silver: Table, gold: Table, categories: Lookup) -> None:
    """Backfill missing categories, rewriting only the date partitions that change. Bronze is not read.

    Gold is backfilled from its own rows, since its measures are additive. Unpublished dates therefore stay out of
    Gold, and if the job fails between the two layers, a rerun can still detect the remaining work.
    """
    with logged("refill of categories"):
        _backfill_table_categories(silver, categories, lambda df: df)
        _backfill_table_categories(gold, categories, lambda df: roll_up(df, GOLD_KEYS))


def _backfill_table_categories(
    table: Table, categories: Lookup, post_process: Callable[[DataFrame], DataFrame]
) -> None:
    table.finish_pending()
    existing_df = table.read()
    matched_df = with_categories(
        existing_df.filter(lacks_category()), categories
    ).filter(~lacks_category())
    affected_partitions = matched_df.select(*table.partition_by).distinct().collect()
    log.info("Refilling %d dates of %s", len(affected_partitions), table.name)
    if affected_partitions:
        backfilled_df = with_categories(
            existing_df.filter(table.in_partitions(affected_partitions)), categories
        )
        table.replace_once(f"refill-{uuid.uuid4().hex}", post_process(backfilled_df))
