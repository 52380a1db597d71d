"""Helpers for tables partitioned by arrival time."""

from collections.abc import Collection, Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.dates import month_start, timestamp_ntz_literal
from bateia.functions.lists import null_safe_isin
from bateia.schemas import RECEIVED_AT
from bateia.sources.catalog import list_partitions


def with_arrival_partition_columns(
    df: DataFrame, partition_by: Iterable[str]
) -> DataFrame:
    """Add the columns in `partition_by` that are derived from the arrival timestamp."""
    partition_exprs = _derive_partition_columns(F.col(RECEIVED_AT))
    return df.withColumns(
        {
            name: partition_exprs[name]
            for name in partition_by
            if name in partition_exprs
        }
    )


def filter_by_arrival_range(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the rows received between `start` and `end`, inclusive.

    A timestamp filter alone opens every file, so any arrival partition columns are also filtered to enable pruning.
    """
    lower = _derive_partition_columns(timestamp_ntz_literal(start))
    upper = _derive_partition_columns(timestamp_ntz_literal(end))
    for name in lower.keys() & df.columns:
        df = df.filter(F.col(name).between(lower[name], upper[name]))
    return df.filter(
        F.col(RECEIVED_AT).between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
    )


def collect_arrival_days(df: DataFrame) -> list[date | None]:
    """Collect the distinct arrival dates. The result size is bounded by the date range, not the row count."""
    return [day for (day,) in df.select(F.to_date(RECEIVED_AT)).distinct().collect()]


def filter_by_arrival_days(df: DataFrame, days: Collection[date | None]) -> DataFrame:
    """Return the rows received on `days`, pruning partitions if the table is partitioned by arrival time."""
    if "arrival_day" in df.columns:
        return df.filter(null_safe_isin("arrival_day", days))
    if "arrival_month" in df.columns:
        df = df.filter(
            null_safe_isin(
                "arrival_month", (day and day.replace(day=1) for day in days)
            )
        )
    return filter_by_arrival_days(
        with_arrival_partition_columns(df, ["arrival_day"]), days
    ).drop("arrival_day")


def get_latest_arrival_day(spark: SparkSession, table_name: str) -> date | None:
    """Return the latest `arrival_day` partition in the catalog, or None if the table has no such partition."""
    if "arrival_day" not in spark.table(table_name).columns:
        return None
    if not any(
        column.isPartition and column.name == "arrival_day"
        for column in spark.catalog.listColumns(table_name)
    ):
        return None
    return (
        list_partitions(spark, table_name, {"arrival_day": "date"})
        .agg(F.max("arrival_day"))
        .first()[0]
    )


def _derive_partition_columns(received_at: Column) -> dict[str, Column]:
    return {
        "arrival_day": F.to_date(received_at),
        "arrival_month": month_start(F.to_date(received_at)),
    }
