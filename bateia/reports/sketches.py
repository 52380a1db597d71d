"""Approximate reports based on fixed-size sketches with a small, bounded error."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.functions.dates import month_start
from bateia.functions.money import revenue
from bateia.operators.periods import Period
from bateia.plans.customers import filter_identified_sales

# 2**14 HyperLogLog registers: at most about 8 kB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14

# Frequent-item sketches are pre-merged in this many groups, so no single task merges a sketch from every other task.
_MERGE_GROUPS = 256


def build_daily_customer_sketches(silver: DataFrame) -> DataFrame:
    """Compute the line count and a mergeable HyperLogLog sketch of customer IDs per date and region."""
    return (
        silver.filter(F.col("data").isNotNull())
        .groupBy("data", "regiao_cliente")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("id_cliente", _HLL_BITS).alias("customers"),
        )
        .withColumn("month", month_start("data"))
    )


def unique_customers(
    sketches: DataFrame, period: Period | None = None, *, monthly: bool = True
) -> DataFrame:
    """Merge daily sketches to estimate distinct customers per region, either per month or for the whole period."""
    if period is not None:
        sketches = sketches.filter(
            period.whole_months().contains("month") & period.contains()
        )
    keys = (
        [F.col("month").alias("sale_month"), "regiao_cliente"]
        if monthly
        else ["regiao_cliente"]
    )
    return sketches.groupBy(*keys).agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("unique_customers"),
    )


def compute_order_value_percentiles(
    silver: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p90 and p99 order values per channel. Each is an observed value within `rank_error` in rank."""
    orders = (
        silver.filter(F.col("id_venda").isNotNull())
        .groupBy("canal_venda", "id_venda")
        .agg(revenue().alias("value"))
        .filter(F.col("value").isNotNull())
    )
    percentiles = F.percentile_approx(
        "value", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    percentile_columns = (
        percentiles[index].alias(name)
        for index, name in enumerate(["p50", "p90", "p99"])
    )
    return orders.groupBy("canal_venda").agg(
        F.count("*").alias("orders"), *percentile_columns
    )


def find_frequent_customers(sales: DataFrame, share: float = 0.001) -> DataFrame:
    """Return all accounts above `share` of the order lines, and none below half of it, with estimated line counts.

    Uses a single pass with Misra-Gries sketches, so the shuffle does not grow with the number of customers. The
    error of a sketch with m counters is at most 3.5 / m of all lines. The sketch is sized to keep the error below
    a quarter of `share`, and the filter threshold is three quarters of `share`.
    """
    num_counters = math.ceil(16 / share)
    # Spark cannot combine zero sketches, so group by a constant to return no rows for empty input.
    merged_sketch = (
        filter_identified_sales(sales)
        .withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("id_cliente"), F.lit(num_counters)
            ).alias("sketch"),
            F.count("*").alias("lines"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
            ).alias("sketch"),
            F.sum("lines").alias("total_rows"),
        )
    )
    top_candidates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / share))
    )
    return (
        merged_sketch.select(F.inline(top_candidates), "total_rows")
        .filter(F.col("count") > 0.75 * share * F.col("total_rows"))
        .select(
            F.col("item").alias("id_cliente"),
            F.col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
