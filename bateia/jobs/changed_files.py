"""Incrementally sync Silver with the cleaned Bronze data by tracking changed Bronze files.

A date-based load is expensive here: nearly every delivery has a few rows without a date, so rebuilding the null date
scans the full history. This load instead maintains a lineage table of row counts per Bronze file and sale date.
Rows from new files are appended, however late they arrive. A date is rebuilt only if one of its source files was
removed or another job wrote to it in Silver, and only the arrival days that contain it are read.

The next run treats a partial write like a write by another job, so no rows are lost or duplicated.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bateia.functions.lists import null_safe_isin
from bateia.jobs.changed_dates import find_changed_dates, compute_partition_digests
from bateia.jobs.coverage import covering
from bateia.jobs.layers import clean_for_silver
from bateia.jobs.logs import logged
from bateia.operators.guards import require_non_empty
from bateia.operators.periods import Days
from bateia.operators.schema import enforce_schema
from bateia.operators.skew import join_per_key
from bateia.plans.lookups import Lookups
from bateia.plans.silver import with_sale_date
from bateia.schemas import RECEIVED_AT, SALE_SCHEMA
from bateia.session import checkpoint
from bateia.sources.arrivals import filter_by_arrival_days
from bateia.sources.lakehouse import BY_ARRIVAL_DAY, BY_DATE
from bateia.sources.tables import Table

log = logging.getLogger(__name__)

_LINEAGE_SCHEMA = f"_file bigint, arrival_day date, name string, data date, line_count bigint, {RECEIVED_AT} timestamp_ntz"


@dataclass(frozen=True)
class SilverLoadStats:
    """Counts of files loaded and dates rebuilt in one run."""

    new_files: int
    rebuilt_dates: int


def load_changed_files(
    bronze: Table, silver: Table, lookups: Lookups, *, strict: bool = False
) -> SilverLoadStats:
    """Incrementally update Silver to match the output of `load_silver`, regardless of other writes to either table.

    Rows written to Silver without going through Bronze are removed, and the first run rebuilds all existing dates.
    Changes to `lookups` are not detected; use `refill_categories` for those. Writes nothing if nothing has changed,
    and raises if Bronze has no files.
    """
    if bronze.partition_by != BY_ARRIVAL_DAY or silver.partition_by != BY_DATE:
        raise ValueError(
            "Bronze must be partitioned by arrival day, and Silver by date"
        )
    with logged("load the changed files of Bronze"):
        for table in (bronze, silver):
            table.rescan()
        files = require_non_empty(checkpoint(_list_files(bronze)), bronze.name)
        lineage_table = _get_lineage_table(silver)
        digests_table = get_loaded_digests_table(silver)
        digests = compute_partition_digests(silver)
        digests_table.declare(digests.schema)

        new_files = checkpoint(files.join(lineage_table.read(), "_file", "left_anti"))
        removed_file_dates = {
            day
            for (day,) in lineage_table.read()
            .join(files, "_file", "left_anti")
            .select("data")
            .distinct()
            .collect()
        }
        stale_days = Days(
            removed_file_dates | find_changed_dates(digests, digests_table.read()).dates
        )
        stats = SilverLoadStats(new_files.count(), len(stale_days.dates))
        log.info("%s", stats)
        if not stats.new_files and not stats.rebuilt_dates:
            return stats

        new_rows = _read_files(bronze, new_files)
        new_lineage = checkpoint(_build_lineage(new_rows, new_files))
        current_lineage = (
            lineage_table.read()
            .join(files, "_file", "left_semi")
            .unionByName(new_lineage)
        )
        with covering(silver, current_lineage):
            if stats.rebuilt_dates:
                rebuild_rows = _read_files(
                    bronze,
                    files.join(
                        current_lineage.filter(stale_days.contains()),
                        "_file",
                        "left_semi",
                    ),
                )
                silver.overwrite(
                    clean_for_silver(
                        rebuild_rows.drop("_file"), silver, lookups, strict=strict
                    ),
                    stale_days.contains(),
                )
            if stats.new_files:
                sales = clean_for_silver(
                    new_rows.drop("_file"), silver, lookups, strict=strict
                )
                silver.append(sales.filter(~stale_days.contains()))
        if removed_file_dates:
            lineage_table.overwrite(current_lineage.hint("rebalance"))
        elif stats.new_files:
            lineage_table.append(new_lineage.hint("rebalance"))
        digests_table.overwrite(compute_partition_digests(silver).hint("rebalance"))
        return stats


def get_loaded_digests_table(silver: Table) -> Table:
    """Return the companion table that stores each Silver partition's file digest as of the last load."""
    return silver.companion("as_loaded")


@contextmanager
def keeping_origins(bronze: Table, silver: Table) -> Iterator[None]:
    """Preserve the lineage of fully loaded days across a block that rewrites Bronze files without changing rows."""
    lineage_table = _get_lineage_table(silver)
    files_before = checkpoint(_list_files(bronze))
    key_columns = ["_file", "arrival_day"]
    unmatched = (
        files_before.select(key_columns)
        .union(lineage_table.read(key_columns).distinct())
        .groupBy(key_columns)
        .count()
        .filter("count = 1")
    )
    was_loaded = ~null_safe_isin(
        "arrival_day",
        (day for (day,) in unmatched.select("arrival_day").distinct().collect()),
    )
    yield
    files_after = _list_files(bronze)
    new_files = checkpoint(
        files_after.filter(was_loaded).join(files_before, "_file", "left_anti")
    )
    if not new_files.isEmpty():
        replaced_files = files_before.filter(was_loaded).join(
            files_after, "_file", "left_anti"
        )
        retained_lineage = lineage_table.read().join(
            replaced_files, "_file", "left_anti"
        )
        lineage_table.overwrite(
            retained_lineage.unionByName(
                _build_lineage(_read_files(bronze, new_files), new_files)
            ).hint("rebalance")
        )


def _get_lineage_table(silver: Table) -> Table:
    lineage_table = silver.companion("origins")
    lineage_table.declare(StructType.fromDDL(_LINEAGE_SCHEMA))
    return lineage_table


def _list_files(bronze: Table) -> DataFrame:
    files = bronze.files().withColumn("name", F.substring_index("path", "/", -1))
    return files.withColumn(
        "_file", _file_key(F.col("name"), "length", "modificationTime")
    ).drop("path")


def _read_files(bronze: Table, files: DataFrame) -> DataFrame:
    """Read the rows of `files` with their `_file` key, pruning other arrival days and files older than all of them."""
    min_mtime_by_day = dict(
        files.groupBy("arrival_day")
        .agg(F.unix_micros(F.min("modificationTime")))
        .collect()
    )
    is_recent = F.col("_metadata.file_modification_time") >= F.timestamp_micros(
        F.lit(min(min_mtime_by_day.values(), default=0))
    )
    # The scan returns URI-encoded file names. Escape plus signs so that they are not decoded as spaces.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    file_key = _file_key(
        file_name, "_metadata.file_size", "_metadata.file_modification_time"
    )
    df = (
        filter_by_arrival_days(bronze.read(), min_mtime_by_day)
        .filter(is_recent)
        .withColumn("_file", file_key)
    )
    file_sizes = files.select("_file", F.col("length").alias("_size"))
    return join_per_key(df, file_sizes, ["_file"], F.col("_size")).drop("_size")


def _build_lineage(df: DataFrame, files: DataFrame) -> DataFrame:
    """Return the row count and latest arrival per file and sale date. Empty files get a null date and a zero count."""
    sales = with_sale_date(enforce_schema(df, SALE_SCHEMA, keep=["_file", RECEIVED_AT]))
    latest_arrival = F.max(F.col(RECEIVED_AT).try_cast("timestamp_ntz")).alias(
        RECEIVED_AT
    )
    counts = sales.groupBy("_file", "data").agg(
        F.count("*").alias("line_count"), latest_arrival
    )
    return (
        files.select("_file", "arrival_day", "name")
        .join(counts, "_file", "left")
        .fillna(0, ["line_count"])
    )


def _file_key(name: Column, length: str, modified_at: str) -> Column:
    return F.xxhash64("arrival_day", name, length, modified_at)
