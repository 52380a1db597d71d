"""Queries that run data quality checks and audits directly on a folder of source tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.dataset import FIRST_DAY, TODAY, SalesData
from bateia.operators.guards import require_non_empty
from bateia.operators.periods import Period
from bateia.quality import bronze, checks, deliveries


def check_freshness(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Count the Silver rows dated yesterday."""
    return checks.freshness(
        SalesData(spark, folder).silver_in(Period.previous_day(today)), today
    )


def check_null_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products that still have null categories after the lookup is applied."""
    return checks.null_categories(SalesData(spark, folder).silver)


def check_invalid_states(spark: SparkSession, folder: str) -> DataFrame:
    """Count Silver rows per missing or malformed state code."""
    return checks.invalid_states(SalesData(spark, folder).silver)


def quality_gate(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    limits: checks.Limits = checks.Limits(),
    stop_on_failure: bool = False,
) -> DataFrame:
    """Run all quality gate checks and report whether each one passed."""
    data = SalesData(spark, folder)
    return checks.run_quality_gate(
        data.bronze, data.silver, today, limits, stop_on_failure=stop_on_failure
    )


def find_lines_without_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Silver rows counted by `check_null_categories`."""
    return SalesData(spark, folder).silver.filter(checks.lacks_category())


def find_lines_with_invalid_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Silver rows counted by `check_invalid_states`."""
    return SalesData(spark, folder).silver.filter(checks.has_invalid_state())


def require_non_empty_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Return Bronze, raising an error if it is empty."""
    data = SalesData(spark, folder)
    return require_non_empty(data.bronze, data.bronze_path)


def count_silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Silver row count as a single-row DataFrame."""
    return SalesData(spark, folder).silver.agg(F.count("*").alias("total"))


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows or text lines in each of the four sources."""
    data = SalesData(spark, folder)
    sources = {
        "bronze": data.bronze,
        "csv": data.csv_lines,
        "json": data.json_lines,
        "drift": data.drifted,
    }
    return checks.count_layer_rows(sources)


def profile_bronze_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the null count, cardinality, skew and range of each raw column."""
    return bronze.profile_columns(SalesData(spark, folder).bronze)


def audit_date_time_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows whose date or time is null after cleaning, or whose date is inferred or in the future."""
    return bronze.summarise_date_time_issues(SalesData(spark, folder).bronze)


def unmapped_state_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw state values that have no exact lookup match, with a suggested code."""
    data = SalesData(spark, folder)
    return bronze.find_unmapped_states(data.bronze, data.states)


def audit_category_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Flag products that are missing from the category lookup or conflict with it."""
    data = SalesData(spark, folder)
    return bronze.find_category_gaps(data.bronze, data.categories)


def detect_price_outliers(
    spark: SparkSession, folder: str, factor: float = 3
) -> DataFrame:
    """Return rows whose price is an outlier relative to the product's median price."""
    return bronze.find_price_outliers(SalesData(spark, folder).bronze, factor)


def report_schema_drift_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report source schema drift and the number of values lost in Silver as a result."""
    return bronze.measure_drift_impact(SalesData(spark, folder).drifted)


def report_json_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and value types observed in the JSON source."""
    return deliveries.profile_json_fields(SalesData(spark, folder).json_lines)


def report_daily_delivery_sla(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Count the rows that arrived in time for the daily load, for each day through yesterday."""
    period = Period(FIRST_DAY, today - timedelta(days=1))
    return deliveries.compute_daily_sla(
        SalesData(spark, folder).silver_with_arrival, period
    )


def report_daily_volume_anomalies(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Flag unusually low or high row counts per channel, for each day with four weeks of history."""
    period = Period(FIRST_DAY + timedelta(weeks=4), today - timedelta(days=1))
    return deliveries.detect_volume_anomalies(SalesData(spark, folder).silver, period)
