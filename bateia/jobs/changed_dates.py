"""Detect the date partitions that changed since a job last ran, without reading data files.

Streams, appends, reloads, erasures and other tools all write to Silver without recording which partitions they touch.
Every write creates new files, though, so the digest of a partition's file listing changes whenever its rows may have.
Compaction also changes the digest, causing one unnecessary recomputation unless it runs inside `keeping_digests`.
"""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.operators.periods import Days
from bateia.operators.skew import join_null_safe
from bateia.session import checkpoint
from bateia.sources.lakehouse import BY_DATE
from bateia.sources.tables import Table

log = logging.getLogger(__name__)


def compute_partition_digests(table: Table) -> DataFrame:
    """Compute a `digest` of file names, sizes and modification times for each partition that has files."""
    file_hash = F.xxhash64(
        F.substring_index("path", "/", -1), "length", "modificationTime"
    )
    return (
        table.files()
        .groupBy(*table.partition_by)
        .agg(F.bit_xor(file_hash).alias("digest"))
    )


def listings_of(target: Table) -> Table:
    """Return the state table in which `changed_dates` stores the digests of `target` and its source."""
    return target.companion("listings")


def find_changed_dates(current: DataFrame, previous: DataFrame) -> Days:
    """Return the dates in the symmetric difference of two digest sets. Collects at most one row per date."""
    unmatched = (
        current.unionByName(previous)
        .groupBy(current.columns)
        .count()
        .filter("count = 1")
    )
    return Days(day for (day,) in unmatched.select("data").distinct().collect())


@contextmanager
def changed_dates(source: Table, target: Table, rule: str = "") -> Iterator[Days]:
    """Yield the dates for which the `with` block must recompute `target` from `source`.

    A date is stale if its files in either table, or the `rule`, changed since the last successful run. This includes
    dates deleted from the source, and all dates on the first run. The source is listed before the block and the
    target after it, so concurrent writes to the source are picked up by the next run.
    """
    if source.partition_by != BY_DATE or target.partition_by != BY_DATE:
        raise ValueError(
            f"{source.name} and {target.name} must both be partitioned by date"
        )
    for table in (source, target):
        table.rescan()
    source_digests = checkpoint(_listed(source, "source", rule))
    state_table = listings_of(target)
    state_table.declare(source_digests.schema)
    stale_dates = find_changed_dates(
        source_digests.union(_listed(target, "target", rule)), state_table.read()
    )
    log.info("%s of %s are out of date", stale_dates, target.name)
    yield stale_dates
    if stale_dates.dates:
        state_table.overwrite(
            source_digests.union(_listed(target, "target", rule)).hint("rebalance")
        )


@contextmanager
def keeping_digests(table: Table, holders: Iterable[Table]) -> Iterator[None]:
    """Update the digests stored in `holders` after a block that rewrites the files of `table` without changing rows."""
    old_digests = checkpoint(compute_partition_digests(table))
    yield
    new_digests = compute_partition_digests(table).withColumnRenamed("digest", "new")
    updates = checkpoint(
        join_null_safe(old_digests, new_digests, ["data"]).filter("digest != new")
    )
    if updates.isEmpty():
        return
    for state_table in holders:
        state_table.finish_pending()
        if state_table.exists():
            joined = join_null_safe(
                state_table.read(), updates, ["data", "digest"], "left"
            )
            state_table.overwrite(
                joined.withColumn("digest", F.coalesce("new", "digest"))
                .drop("new")
                .hint("rebalance")
            )


def _listed(table: Table, side: str, rule: str) -> DataFrame:
    return compute_partition_digests(table).withColumns(
        {"side": F.lit(side), "rule": F.lit(rule)}
    )
