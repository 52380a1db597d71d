"""Silver and Gold load jobs: full loads, date-based loads and quality-gated publishing.

Each job is idempotent: it either overwrites the dates it writes or appends a named batch exactly once.
Rerunning a job, or restarting it after an interruption at any point, produces the same tables.
"""

import logging
from contextlib import AbstractContextManager
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.functions.money import sum_money
from bateia.jobs.arrival_index import IndexedBronze
from bateia.jobs.coverage import covering, is_uncovered
from bateia.jobs.logs import logged
from bateia.jobs.merges import add_to_layers
from bateia.jobs.versions import record_repair
from bateia.operators.guards import require_non_empty
from bateia.operators.periods import Days, Period
from bateia.operators.schema import enforce_schema, standardise_names
from bateia.operators.skew import join_null_safe
from bateia.plans.gold import compute_daily_kpis
from bateia.plans.lookups import Lookups
from bateia.plans.silver import (
    filter_bronze_by_sale_date,
    clean_sales,
    detect_source_drift,
    to_silver,
)
from bateia.quality.checks import (
    Limits,
    reconcile_gold_with_silver,
    lacks_category,
    run_quality_gate,
)
from bateia.quality.deliveries import DAILY_LOAD_HOUR
from bateia.schemas import RECEIVED_AT, SILVER_SCHEMA
from bateia.session import checkpoint
from bateia.sources.arrivals import filter_by_arrival_range, get_latest_arrival_day
from bateia.sources.tables import Table

log = logging.getLogger(__name__)


def run_etl(
    job_name: str,
    source_table: str,
    silver: Table,
    gold: Table,
    lookups: Lookups,
    *,
    limits: Limits | None = None,
    today: date | None = None,
) -> None:
    """Run the main ETL job: clean all of Bronze into Silver and publish the daily KPIs to Gold.

    Gold is aggregated before Silver casts quantities to 32 bits, so only this job includes larger quantities.
    With `limits`, the quality gate runs on the stored Silver and a failed check stops the job before Gold is written.
    """
    with logged(job_name):
        with _track_full_coverage(silver, source_table) as bronze:
            evolved_columns = _get_evolved_columns(bronze, silver)
            sales = clean_sales(bronze, lookups, keep=evolved_columns)
            log.info("Writing Silver to %s", silver.name)
            silver.overwrite(enforce_schema(sales, SILVER_SCHEMA, keep=evolved_columns))
        if limits is not None:
            log.info("Running the quality gate")
            run_quality_gate(
                bronze,
                silver.read(),
                today or date.today(),
                limits,
                stop_on_failure=True,
            )
        log.info("Writing Gold to %s", gold.name)
        gold.overwrite(compute_daily_kpis(sales))


def load_silver(
    source_table: str, silver: Table, lookups: Lookups, *, strict: bool = False
) -> None:
    """Clean all of Bronze into Silver. With `strict`, schema drift in the source fails the job."""
    with logged("load Silver"), _track_full_coverage(silver, source_table) as bronze:
        silver.overwrite(clean_for_silver(bronze, silver, lookups, strict=strict))


def publish_gold(
    silver: Table, gold: Table, verdicts: Table, max_null_share: float = 0.25
) -> None:
    """Publish the Silver dates whose missing-category and missing-state rates are each at most `max_null_share`.

    A date that fails the check is removed from Gold, even if an earlier run published it, but remains in Silver.
    Each date's counts, check result and resulting Gold totals are written to `verdicts`.
    """
    with logged("publish Gold"):
        require_non_empty(silver.read(), silver.name)
        verdicts.overwrite(publish_dates(silver, gold, max_null_share, F.lit(True)))


def publish_dates(
    silver: Table, gold: Table, max_null_share: float, date_filter: Column
) -> DataFrame:
    """Apply the rules of `publish_gold` to the dates matching `date_filter`, and return their check results."""
    sales = silver.read().filter(date_filter)
    counts = sales.groupBy("data").agg(
        F.count("*").alias("line_count"),
        F.count_if(lacks_category()).alias("null_categories"),
        F.count_if(F.col("uf_cliente").isNull()).alias("null_states"),
    )
    is_within_threshold = F.greatest(
        "null_categories", "null_states"
    ) <= max_null_share * F.col("line_count")
    check_results = checkpoint(counts.withColumn("published", is_within_threshold))
    failed_dates = check_results.filter(~F.col("published")).select("data").collect()
    log.info("Holding back %d dates", len(failed_dates))
    gold.overwrite(
        compute_daily_kpis(sales.filter(~silver.in_partitions(failed_dates))),
        date_filter,
    )

    aggregations = [
        F.count("*").alias("gold_rows"),
        sum_money("faturamento_total").alias("revenue"),
    ]
    gold_totals = gold.read().filter(date_filter).groupBy("data").agg(*aggregations)
    return join_null_safe(check_results, gold_totals, ["data"], "left").fillna(
        0, ["gold_rows"]
    )


def load_previous_day(
    source: IndexedBronze | str,
    silver: Table,
    gold: Table,
    lookups: Lookups,
    run_date: date,
) -> bool:
    """Run the daily load: overwrite the day before `run_date` in Silver and Gold, leaving other dates unchanged.

    Only rows received before the run's scheduled hour are included, so a rerun reads the same rows.
    Returns False without writing if there are none. With an `IndexedBronze`, only the arrival days containing that
    date are scanned; with a table name, every file footer is read.
    """
    yesterday = Period.previous_day(run_date)
    with logged(f"daily load of {yesterday.start}"):
        bronze = _read_bronze_period(source, silver, yesterday)
        if RECEIVED_AT in bronze.columns:
            bronze = filter_by_arrival_range(
                bronze,
                datetime.min,
                _get_scheduled_time(run_date) - datetime.resolution,
            )
        if bronze.isEmpty():
            log.warning(
                "Bronze has no rows for %s; nothing was written", yesterday.start
            )
            return False
        replace_dates(bronze, silver, gold, lookups, yesterday)
        return True


def load_arrivals(
    source_table: str, silver: Table, gold: Table, lookups: Lookups, run_date: date
) -> None:
    """Incrementally load the rows received in the 24 hours before the scheduled run, regardless of sale date.

    Late-arriving sales are included, so no backfill is needed. If Bronze is partitioned by arrival, only the latest
    partitions are scanned. Each run date is applied exactly once, in any order. Rows already loaded by a full load,
    a reload or `load_previous_day` are skipped.
    """
    until = _get_scheduled_time(run_date)
    since = until - timedelta(days=1)
    with logged(f"load of arrivals until {until}"):
        bronze = standardise_names(silver.spark.table(source_table))
        arrivals = filter_by_arrival_range(bronze, since, until - datetime.resolution)
        if arrivals.isEmpty():
            log.warning(
                "%s received nothing in the day before %s; nothing was written",
                source_table,
                until,
            )
            return
        sales = to_silver(
            arrivals,
            lookups,
            keep=[*_get_evolved_columns(arrivals, silver), RECEIVED_AT],
        )
        new_sales = sales.filter(is_uncovered(silver, since)).drop(RECEIVED_AT)
        add_to_layers(f"arrivals until {until}", new_sales, silver, gold)


def reload_dates(
    source: IndexedBronze | str,
    silver: Table,
    gold: Table,
    lookups: Lookups,
    period: Period | Days,
) -> None:
    """Backfill the dates in `period` in Silver and Gold from Bronze, including all late-arriving rows."""
    with logged(f"reload of {period}"):
        if isinstance(source, str):
            _read_source(silver, source)
        else:
            require_non_empty(source.entries(), source.index.name)
        replace_dates(
            _read_bronze_period(source, silver, period), silver, gold, lookups, period
        )


def reload_late_dates(
    bronze: IndexedBronze,
    silver: Table,
    gold: Table,
    lookups: Lookups,
    arrived_since: date | None = None,
) -> Days:
    """Detect and backfill the dates whose row counts differ between Bronze and Silver.

    This loads the late-arriving rows that the daily load skips. Only dates that received rows on or after
    `arrived_since` are compared, using the index and the row counts in Silver's file footers. Silver determines the
    remaining work and is written last, so the job can be rerun after an interruption. Returns the rebuilt dates.
    """
    with logged("reload of dates with late rows"):
        silver.declare(SILVER_SCHEMA)
        totals = (
            bronze.entries()
            .groupBy("data")
            .agg(F.sum("line_count"), F.max("arrival_day").alias("last"))
        )
        recent_totals = (
            totals.filter(F.col("last") >= arrived_since) if arrived_since else totals
        )
        bronze_counts = dict(recent_totals.drop("last").collect())
        silver_counts = dict(
            silver.read()
            .filter(Days(bronze_counts).contains())
            .groupBy("data")
            .count()
            .collect()
        )
        stale_days = Days(
            day
            for day, row_count in bronze_counts.items()
            if silver_counts.get(day) != row_count
        )
        log.info("Rebuilding %s", stale_days)
        if stale_days.dates:
            with covering(
                silver, bronze.rows_dated(stale_days), stale_days
            ) as covered_df:
                sales = clean_for_silver(covered_df, silver, lookups)
                gold.overwrite(compute_daily_kpis(sales), stale_days.contains())
            silver.overwrite(sales, stale_days.contains())
        return stale_days


def replace_dates(
    bronze: DataFrame,
    silver: Table,
    gold: Table,
    lookups: Lookups,
    period: Period | Days,
) -> None:
    """Overwrite `period` in Silver and Gold using the given Bronze rows."""
    with covering(silver, bronze, period) as covered_df:
        store_layers(
            clean_for_silver(covered_df, silver, lookups), silver, gold, period
        )


def repair_gold(silver: Table, gold: Table) -> list[date | None]:
    """Rebuild only the Gold dates whose totals do not reconcile with Silver, and return those dates.

    This also publishes dates that `publish_gold` rejected, so use it only on a Gold table without that quality gate.
    """
    with logged("repair of Gold"):
        gold.finish_pending()
        sales = require_non_empty(silver.read(), silver.name)
        mismatched_dates = (
            reconcile_gold_with_silver(sales, gold.read())
            .filter(~F.col("in_sync"))
            .select("data")
        )
        stale_partitions = mismatched_dates.union(
            gold.partitions().subtract(silver.partitions())
        ).collect()
        log.info("Rebuilding %d dates", len(stale_partitions))
        if stale_partitions:
            gold.overwrite(
                compute_daily_kpis(sales), gold.in_partitions(stale_partitions)
            )
        record_repair(gold)
        return [row.data for row in stale_partitions]


def store_layers(
    sales: DataFrame, silver: Table, gold: Table, period: Period | Days | None = None
) -> None:
    """Overwrite Silver, or only its dates in `period`, with `sales`, then derive Gold from the stored rows."""
    date_filter = F.lit(True) if period is None else period.contains()
    log.info("Writing Silver to %s", silver.name)
    silver.overwrite(sales, date_filter)
    log.info("Writing Gold to %s", gold.name)
    gold.overwrite(compute_daily_kpis(silver.read().filter(date_filter)), date_filter)


def append_with_new_columns(
    batch_id: str, bronze: DataFrame, silver: Table, lookups: Lookups
) -> None:
    """Append a batch to Silver exactly once, evolving the schema to include new source columns.

    The columns are added to the catalog table and are null for older rows. No existing files are rewritten.
    """
    with logged(f"append of {batch_id}"):
        silver.append_once(
            batch_id, to_silver(bronze, lookups, keep=detect_source_drift(bronze).added)
        )


def clean_for_silver(
    bronze: DataFrame, silver: Table, lookups: Lookups, *, strict: bool = False
) -> DataFrame:
    """Clean Bronze rows to match the schema of `silver`, including columns added by schema evolution."""
    return to_silver(
        bronze, lookups, keep=_get_evolved_columns(bronze, silver), strict=strict
    )


def _read_bronze_period(
    source: IndexedBronze | str, target: Table, period: Period | Days
) -> DataFrame:
    """Read the Bronze rows for `period`, using the index if available and otherwise filtering the named table."""
    if isinstance(source, str):
        return filter_bronze_by_sale_date(target.spark.table(source), period)
    return source.rows_dated(period)


def _get_scheduled_time(run_date: date) -> datetime:
    return datetime.combine(run_date, time(DAILY_LOAD_HOUR))


def _get_evolved_columns(bronze: DataFrame, silver: Table) -> list[str]:
    """Return the source columns added to Silver by schema evolution, which a reload must preserve."""
    added_columns = [
        name
        for name in detect_source_drift(bronze).added
        if name not in SILVER_SCHEMA.names
    ]
    return [
        name
        for name in added_columns
        if silver.exists() and name in silver.read().columns
    ]


def _track_full_coverage(
    silver: Table, source_table: str
) -> AbstractContextManager[DataFrame]:
    bronze = _read_source(silver, source_table)
    return covering(
        silver, bronze, newest_day=get_latest_arrival_day(silver.spark, source_table)
    )


def _read_source(target: Table, source_table: str) -> DataFrame:
    log.info("Reading Bronze from %s", source_table)
    return require_non_empty(target.spark.table(source_table), source_table)
