"""Streaming aggregations of incoming sales, written to tables partitioned by month."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bateia.functions.dates import (
    month_start,
    to_sale_timestamp,
    from_utc_ntz,
    to_utc_ntz,
)
from bateia.functions.money import line_revenue, sum_money
from bateia.functions.text import fingerprint
from bateia.jobs.merges import merge_once, upsert_by_key
from bateia.plans.lookups import Lookups
from bateia.plans.silver import conform_bronze, to_silver
from bateia.schemas import RECEIVED_AT, SALE_COLUMNS
from bateia.session import cached, session_settings
from bateia.sources.arrivals import with_arrival_partition_columns
from bateia.sources.tables import Table
from bateia.streaming.runner import Schedule, start

log = logging.getLogger(__name__)

# State with one entry per sale line outgrows the heap, so use the RocksDB state store.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Use few partitions: hourly state stays small at any volume, and each state partition writes a file per batch.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

# Maps each data quality metric to the Silver column whose nulls it counts.
_NULL_METRIC_COLUMNS = {
    "null_dates": "data",
    "null_times": "horario",
    "null_states": "uf_cliente",
    "null_categories": "categoria_produto",
}


def stream_channel_kpis(
    bronze: DataFrame, kpis: Table, schedule: Schedule
) -> StreamingQuery:
    """Maintain line counts, units and revenue per day and channel over deduplicated sale lines.

    The state store keeps a hash of every line with no TTL, since a duplicate can arrive at any time.
    `dropDuplicates` would shuffle all duplicates of a line to one task, whereas partial aggregation combines them
    before the shuffle. A line is new if its first-seen and last-seen batches are the same.
    """
    lines_df = conform_bronze(bronze).withColumn("line", fingerprint(*SALE_COLUMNS))
    lines_df = to_silver(lines_df, Lookups(), keep=["line"]).select(
        "line",
        "data",
        "canal_venda",
        F.col("quantidade").alias("units"),
        line_revenue().alias("revenue"),
        F.current_timestamp().alias("batch_time"),
    )
    deduplicated_df = lines_df.groupBy(
        "line", "data", "canal_venda", "units", "revenue"
    ).agg(
        F.min("batch_time").alias("first_batch"),
        F.max("batch_time").alias("last_batch"),
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        new_lines_df = batch_df.filter(
            F.col("first_batch") == F.col("last_batch")
        ).withColumn("line_count", F.lit(1))
        merge_once(
            kpis,
            batch_id,
            _aggregate_by_channel(new_lines_df),
            lambda existing_df, updates_df: _aggregate_by_channel(
                existing_df.unionByName(updates_df)
            ),
        )

    with session_settings(bronze.sparkSession, _LARGE_STATE_SETTINGS):
        return start(deduplicated_df, write_batch, schedule, "update")


def stream_quality_monitor(
    bronze: DataFrame,
    monitor: Table,
    lookups: Lookups,
    schedule: Schedule,
    *,
    max_null_share: float = 0.25,
    min_lines: int = 20,
) -> StreamingQuery:
    """Count null dates, times, states and categories after cleaning, per hourly arrival window.

    A window with at least `min_lines` lines sets `alert` and logs a warning if any null rate exceeds
    `max_null_share`. State is one row per hour, so no watermark is needed and late files are never dropped.
    """
    sales_df = to_silver(bronze, lookups, keep=[RECEIVED_AT])
    hourly_df = sales_df.groupBy(F.window(RECEIVED_AT, "1 hour")).agg(
        F.count("*").alias("line_count"),
        *(
            F.count_if(F.col(column).isNull()).alias(metric)
            for metric, column in _NULL_METRIC_COLUMNS.items()
        ),
    )
    line_count = F.col("line_count")
    should_alert = (line_count >= min_lines) & (
        F.greatest(*_NULL_METRIC_COLUMNS) > max_null_share * line_count
    )
    hourly_df = hourly_df.select(
        F.col("window.start").alias("window_start"),
        "line_count",
        *_NULL_METRIC_COLUMNS,
        should_alert.alias("alert"),
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            merge_once(
                monitor,
                batch_id,
                _with_month(batch_df),
                upsert_by_key(["window_start"]),
            )
            alert_count, latest_window = (
                batch_df.filter("alert")
                .agg(F.count("*"), F.max("window_start"))
                .first()
            )
        if alert_count:
            log.warning(
                "Cleaning lost too many values in %d hours, the last starting at %s",
                alert_count,
                latest_window,
            )

    with session_settings(bronze.sparkSession, _SMALL_STATE_SETTINGS):
        return start(hourly_df, write_batch, schedule, "update")


def stream_hourly_totals(
    bronze: DataFrame,
    totals: Table,
    set_aside: Table,
    lookups: Lookups,
    schedule: Schedule,
    wait: timedelta = timedelta(hours=48),
) -> StreamingQuery:
    """Maintain line counts and revenue per channel and hour of sale, with `wait` as the allowed lateness.

    Lines classified as `undated`, `future` or `late`, based on their own arrival time, are quarantined in `set_aside`.
    The measures are additive, so each batch's sums are merged into the table. No watermark is used, so no line is
    dropped and the result is independent of file processing order.
    """
    sold_at = to_sale_timestamp(F.col("data"), F.col("horario"))
    sale_hour = F.timestamp_seconds(F.floor(F.unix_seconds(sold_at) / 3600) * 3600)
    delay_micros = F.unix_micros(from_utc_ntz(F.col(RECEIVED_AT))) - F.unix_micros(
        sold_at
    )
    is_late = ~(delay_micros <= wait // timedelta(microseconds=1)).eqNullSafe(True)
    reject_reason = (
        F.when(sold_at.isNull(), "undated")
        .when(delay_micros < 0, "future")
        .when(is_late, "late")
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            to_silver(batch_df, lookups, keep=[RECEIVED_AT]).withColumn(
                "reason", reject_reason
            )
        ) as sales_df:
            rejected_df = sales_df.filter(F.col("reason").isNotNull())
            set_aside.append_once(
                batch_id,
                with_arrival_partition_columns(rejected_df, set_aside.partition_by),
            )
            valid_df = sales_df.filter(F.col("reason").isNull()).select(
                to_utc_ntz(sale_hour).alias("window_start"),
                "canal_venda",
                F.lit(1).alias("line_count"),
                line_revenue().alias("revenue"),
            )
            merge_once(
                totals,
                batch_id,
                _aggregate_by_hour(valid_df),
                lambda existing_df, updates_df: _aggregate_by_hour(
                    existing_df.unionByName(updates_df)
                ),
            )

    return start(bronze, write_batch, schedule)


def _aggregate_by_hour(df: DataFrame) -> DataFrame:
    measures = [
        F.sum("line_count").alias("line_count"),
        sum_money("revenue").alias("revenue"),
    ]
    return _with_month(df.groupBy("window_start", "canal_venda").agg(*measures))


def _aggregate_by_channel(df: DataFrame) -> DataFrame:
    return df.groupBy("data", "canal_venda").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("units").alias("units"),
        sum_money("revenue").alias("revenue"),
        month_start("data").alias("month"),
    )


def _with_month(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.withColumn("month", month_start(F.to_date("window_start")))
