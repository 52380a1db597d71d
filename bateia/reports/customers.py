"""Customer segmentation, ranking and cohort retention reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bateia.functions.dates import month_index, month_start
from bateia.functions.money import revenue, sum_money
from bateia.operators.periods import Period
from bateia.operators.ranking import top_k
from bateia.plans.customers import filter_identified_sales


def count_by_state(customers: DataFrame) -> DataFrame:
    """Count customers per state in the Gold customer table, sorted by count descending."""
    counts = customers.groupBy("estado").agg(F.count("*").alias("total_clientes"))
    return counts.orderBy(F.desc("total_clientes"), F.asc_nulls_last("estado"))


def get_top_customers(customers: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows of the Gold customer table by revenue, in descending order."""
    return top_k(
        customers, [F.round("revenue", 2).desc_nulls_last(), F.col("id_cliente")], k
    )


def aggregate_by_demographics(silver: DataFrame) -> DataFrame:
    """Aggregate revenue, customers and ratings by category, gender and 10-year age band (null for invalid ages)."""
    age = F.col("idade_cliente")
    age_band = F.when(age.between(1, 120), age - age % 10).alias("age_band")
    return silver.groupBy("categoria_produto", "genero_cliente", age_band).agg(
        revenue().alias("revenue"),
        F.count_distinct("id_cliente").alias("customers"),
        F.count(valid_rating()).alias("ratings"),
        F.avg(valid_rating()).alias("mean_rating"),
    )


def compute_cohort_retention(silver: DataFrame, period: Period) -> DataFrame:
    """Compute monthly retention, with cohorts defined by each customer's first purchase month in `period`.

    Both windows run on monthly aggregates, so even a high-volume shared account has only one row per month.
    """
    customer_months = (
        filter_identified_sales(silver.filter(period.contains()))
        .groupBy("id_cliente", month_start("data").alias("month"))
        .agg(revenue().alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("id_cliente"))
        )
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohorts = customer_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("customers"), sum_money("revenue").alias("revenue")
    )
    return cohorts.withColumn(
        "cohort_size", F.max("customers").over(Window.partitionBy("cohort_month"))
    ).select(
        "cohort_month",
        "months_since",
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def valid_rating() -> Column:
    """Return the rating if it is between 1 and 5, otherwise null."""
    return F.when(F.col("avaliacao").between(1, 5), F.col("avaliacao"))
