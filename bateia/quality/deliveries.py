"""Audits of source deliveries for file validity, timeliness and volume anomalies."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bateia.operators.periods import Period
from bateia.schemas import RECEIVED_AT, SOURCE_SCHEMA
from bateia.session import checkpoint
from bateia.sources.json_lines import top_level_fields
from bateia.sources.uploads import ACCEPTED, REJECTED, SKIPPED

# The hour (UTC) at which the daily load ingests the previous day's sales.
DAILY_LOAD_HOUR = 2

_BASELINE_WEEKS = 4


def audit_files(parsed_by_format: Mapping[str, DataFrame]) -> DataFrame:
    """Count skipped, rejected and accepted lines per uploaded file. `is_empty` flags files with no accepted lines."""
    status = F.col("status")
    audit_dfs = (
        parsed_df.groupBy(F.lit(source_format).alias("source_format"), "arquivo").agg(
            F.count("*").alias("line_count"),
            *(
                F.count_if(status == outcome).alias(outcome)
                for outcome in (SKIPPED, REJECTED, ACCEPTED)
            ),
            F.min(F.when(status == REJECTED, F.col("id_linha"))).alias(
                "first_rejected"
            ),
        )
        for source_format, parsed_df in parsed_by_format.items()
    )
    return reduce(DataFrame.unionByName, audit_dfs).withColumn(
        "is_empty", F.col(ACCEPTED) == 0
    )


def profile_json_fields(lines_df: DataFrame) -> DataFrame:
    """Profile each top-level JSON key and value type: count, first and last seen, and whether it matches the schema."""
    name = F.col("field_name")
    json_type = F.col("value_kind")
    string_fields = [
        field.name for field in SOURCE_SCHEMA if field.dataType == StringType()
    ]
    expected_type = F.when(name.isin(string_fields), "string").otherwise("number")
    return (
        top_level_fields(lines_df)
        .groupBy("field_name", "value_kind")
        .agg(
            F.count("*").alias("line_count"),
            F.to_date(F.min(RECEIVED_AT)).alias("first_seen"),
            F.to_date(F.max(RECEIVED_AT)).alias("last_seen"),
        )
        .withColumn(
            "expected",
            name.isin(SOURCE_SCHEMA.names)
            & ((json_type == "null") | (json_type == expected_type)),
        )
    )


def compute_daily_sla(
    sales: DataFrame, period: Period, load_hour: int = DAILY_LOAD_HOUR
) -> DataFrame:
    """Count on-time and late-arriving rows for each day in `period`, using the next morning's load as the cutoff.

    `sales` is Silver with its arrival timestamp. A day is `fresh` if at least one of its rows arrived on time.
    """
    delay_days = F.datediff(F.to_date(RECEIVED_AT), "data")
    on_time = F.col(RECEIVED_AT) < F.timestamp_add(
        "HOUR", F.lit(24 + load_hour), F.col("data").cast("timestamp_ntz")
    )
    counts = {
        "line_count": F.count("*"),
        "on_time_rows": F.count_if(on_time),
        "late_rows": F.count_if(~on_time),
    }
    daily_df = (
        sales.filter(period.contains())
        .groupBy("data")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
    dates_df = sales.sparkSession.range(1, numPartitions=1).select(
        period.each_day().alias("data")
    )
    return (
        dates_df.join(daily_df, "data", "left")
        .fillna(0, list(counts))
        .withColumn("fresh", F.col("on_time_rows") > 0)
    )


def detect_volume_anomalies(
    silver: DataFrame, period: Period, min_baseline: float = 10, factor: float = 2
) -> DataFrame:
    """Compare each channel's daily row count with the median for the same weekday over the previous four weeks.

    A day is `low` or `high` if it deviates by more than `factor` times, unless the baseline is below `min_baseline`.
    Days without rows are filled with 0, since outages would otherwise be absent from the aggregation.
    """
    history_period = period.extended_back(7 * _BASELINE_WEEKS)
    # Group rows outside the history period under a null date so that their channels are still included.
    counts_df = checkpoint(
        silver.filter(F.col("canal_venda").isNotNull())
        .groupBy(
            "canal_venda",
            F.when(history_period.contains(), F.col("data")).alias("data"),
        )
        .agg(F.count("*").alias("line_count"))
    )
    channel_dates_df = (
        counts_df.select("canal_venda")
        .distinct()
        .withColumn("data", history_period.each_day())
    )
    daily_df = channel_dates_df.join(counts_df, ["canal_venda", "data"], "left").fillna(
        0, ["line_count"]
    )

    channel_window = Window.partitionBy("canal_venda").orderBy("data")
    weekly_lags = (
        F.lag("line_count", 7 * week).over(channel_window)
        for week in range(1, _BASELINE_WEEKS + 1)
    )
    prior_counts = F.col("earlier")
    row_count = F.col("line_count")
    baseline = F.col("baseline")
    status = (
        F.when(baseline < min_baseline, "ok")
        .when(row_count < baseline / factor, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("ok")
    )
    return (
        daily_df.withColumn("earlier", F.sort_array(F.array(*weekly_lags)))
        .filter(period.contains())
        .withColumn("baseline", (prior_counts[1] + prior_counts[2]) / 2)
        .select("canal_venda", "data", "line_count", "baseline", status.alias("status"))
    )
