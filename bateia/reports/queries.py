"""Entry points that compute each report from a folder of source tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.dataset import FIRST_DAY, TODAY, SalesData
from bateia.jobs.layers import store_layers
from bateia.jobs.marts import load_customer_sketches
from bateia.operators.periods import Period
from bateia.plans.customers import build_customer_table
from bateia.plans.gold import compute_daily_kpis
from bateia.reports import customers, products, sales, sketches
from bateia.reports.refresh import refresh_reports
from bateia.schemas import GOLD_KEYS
from bateia.sources.lakehouse import Lakehouse

_REPORT_MONTH = Period(date(2024, 1, 1), date(2024, 1, 31))


def top_products_this_month(
    spark: SparkSession, folder: str, today: date = TODAY, k: int = 10
) -> DataFrame:
    """Return the top `k` products by revenue in the current month."""
    gold = compute_daily_kpis(
        SalesData(spark, folder).silver_in(Period.current_month(today))
    )
    return sales.top_products(gold, today, k)


def daily_revenue_by_region(
    spark: SparkSession, folder: str, period: Period = _REPORT_MONTH
) -> DataFrame:
    """Return revenue and unique customers per day and region."""
    return sales.revenue_by_region(SalesData(spark, folder).silver_in(period), period)


def average_ticket_by_channel(
    spark: SparkSession, folder: str, today: date = TODAY, days: int = 30
) -> DataFrame:
    """Return the average order value per channel from `days` days ago onward."""
    return sales.ticket_by_channel(
        SalesData(spark, folder).silver_in(Period.trailing_days(today, days)),
        today,
        days,
    )


def build_reports_from_stored_layers(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    period: Period = _REPORT_MONTH,
) -> DataFrame:
    """Write Silver and Gold, then run the three sales reports and the freshness check on the stored tables."""
    lakehouse = Lakehouse.scratch(spark)
    store_layers(SalesData(spark, folder).silver, lakehouse.silver, lakehouse.gold)
    return refresh_reports(lakehouse.silver, lakehouse.gold, today, period)


def customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by the state of their latest purchase."""
    return customers.count_by_state(
        build_customer_table(SalesData(spark, folder).silver)
    )


def report_gold_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly KPIs per product, with subtotals."""
    return sales.build_monthly_rollup(SalesData(spark, folder).gold)


def report_gold_unique_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct order counts alongside Gold's order line counts."""
    return sales.unique_orders(SalesData(spark, folder).silver)


def report_top_products_by_month_and_state(
    spark: SparkSession, folder: str, k: int = 10
) -> DataFrame:
    """Return the top `k` products by revenue for each month and state."""
    return products.get_top_products_by_state(SalesData(spark, folder).silver, k)


def report_category_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-over-month and year-over-year revenue growth per category."""
    return sales.compute_category_growth(SalesData(spark, folder).silver)


def report_rolling_ticket_by_channel(
    spark: SparkSession, folder: str, today: date = TODAY, days: int = 30
) -> DataFrame:
    """Return the rolling average order value per channel, from the first day with a full window through today."""
    return sales.compute_rolling_average_ticket(
        SalesData(spark, folder).silver,
        Period(FIRST_DAY + timedelta(days=days), today),
        days,
    )


def report_channel_origin_payment_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return a cube of totals over channel, origin and payment method."""
    return sales.build_dashboard_cube(SalesData(spark, folder).silver)


def report_product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products as A (first 80% of revenue), B (next 15%) or C (the rest)."""
    return products.assign_abc_classes(SalesData(spark, folder).silver)


def report_products_bought_together(
    spark: SparkSession, folder: str, min_baskets: int = 3
) -> DataFrame:
    """Return association rules for product pairs bought in the same transaction."""
    return products.compute_association_rules(
        SalesData(spark, folder).bronze, min_baskets
    )


def report_revenue_and_rating_by_demographics(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Return revenue, customer counts and ratings by category, gender and age band."""
    return customers.aggregate_by_demographics(SalesData(spark, folder).silver)


def report_customer_cohort_retention(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return retention for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(
        SalesData(spark, folder).silver, Period(FIRST_DAY, today)
    )


def estimate_unique_customers(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Store a sketch per day and region, then merge the sketches to estimate monthly unique customers per region."""
    sketch_table = Lakehouse.scratch(spark).customer_sketches
    load_customer_sketches(SalesData(spark, folder).silver, sketch_table)
    return sketches.unique_customers(sketch_table.read(), period)


def estimate_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order value per channel."""
    return sketches.compute_order_value_percentiles(SalesData(spark, folder).silver)


def estimate_frequent_customers(
    spark: SparkSession, folder: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: shared or bulk accounts with a large share of all order lines."""
    return sketches.find_frequent_customers(SalesData(spark, folder).bronze, share)


def get_sales_this_month(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return Silver rows from the start of the current month onward."""
    return SalesData(spark, folder).silver_in(Period.current_month(today))


def get_sales_in_period(
    spark: SparkSession, folder: str, period: Period = _REPORT_MONTH
) -> DataFrame:
    """Return Silver rows within an inclusive date range."""
    return SalesData(spark, folder).silver_in(period)


def get_recent_sales(
    spark: SparkSession, folder: str, today: date = TODAY, days: int = 30
) -> DataFrame:
    """Return Silver rows from `days` days ago onward."""
    return SalesData(spark, folder).silver_in(Period.trailing_days(today, days))


def get_yesterdays_sales(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return Silver rows dated yesterday."""
    return SalesData(spark, folder).silver_in(Period.previous_day(today))


def report_revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and unique customers per state."""
    return sales.aggregate_revenue_and_customers(
        SalesData(spark, folder).silver, ["uf_cliente"]
    )


def report_ticket_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average order value per payment method."""
    return sales.average_ticket(SalesData(spark, folder).silver, ["metodo_pagamento"])


def count_lines_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Count order lines per traffic source."""
    return (
        SalesData(spark, folder)
        .silver.groupBy("origem_venda")
        .agg(F.count("*").alias("line_count"))
    )


def report_top_customers(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Return the top `k` customers by revenue."""
    return customers.get_top_customers(
        build_customer_table(SalesData(spark, folder).silver), k
    )


def rank_daily_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return Gold sorted by date, then by revenue descending."""
    date_order, *tiebreakers = map(F.asc_nulls_last, GOLD_KEYS)
    return SalesData(spark, folder).gold.orderBy(
        date_order, F.desc_nulls_last("faturamento_total"), *tiebreakers
    )


def rank_cities_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return all cities sorted by revenue descending."""
    cities = sales.aggregate_revenue_and_customers(
        SalesData(spark, folder).silver, ["cidade_cliente"]
    )
    return cities.orderBy(
        F.desc_nulls_last("faturamento"), F.asc_nulls_last("cidade_cliente")
    )
