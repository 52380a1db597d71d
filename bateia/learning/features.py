"""Customer feature table used as input to the training jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.functions.money import revenue, sum_money
from bateia.operators.periods import Period
from bateia.plans.customers import filter_identified_sales
from bateia.reports.customers import valid_rating


def customer_features(silver: DataFrame, period: Period) -> DataFrame:
    """Compute each customer's recency, frequency, spend and preferences as of the period end, ignoring later sales.

    Grouping sets aggregate each customer's lines by sale, by date and by category in a single scan. The only
    array collected per customer holds dates, so its size is bounded by the number of days in the period.
    """
    dimensions = ["id_venda", "data", "categoria_produto"]
    aggregated = (
        filter_identified_sales(silver.filter(period.contains()))
        .groupingSets(
            [["id_cliente", dimension] for dimension in dimensions],
            "id_cliente",
            *dimensions
        )
        .agg(
            F.count("*").alias("lines"),
            revenue().alias("revenue"),
            F.sum(valid_rating()).alias("stars"),
            F.count(valid_rating()).alias("ratings"),
        )
    )

    def get_daily_value(column: str):
        return F.when(F.col("data").isNotNull(), F.col(column))

    category = F.col("categoria_produto")
    top_category = F.min(
        F.when(
            category.isNotNull(),
            F.struct((-F.col("lines")).alias("fewer"), category.alias("name")),
        )
    )
    customers = aggregated.groupBy("id_cliente").agg(
        F.datediff(F.lit(period.end), F.max("data")).alias("recency_days"),
        F.count("id_venda").alias("orders"),
        sum_money(get_daily_value("revenue")).alias("revenue"),
        F.sort_array(F.collect_list("data")).alias("dates"),
        F.try_divide(
            F.sum(get_daily_value("stars")), F.sum(get_daily_value("ratings"))
        ).alias("mean_rating"),
        top_category["name"].alias("favourite_category"),
    )
    gaps = F.transform(
        "dates", lambda day, index: F.datediff(day, F.get("dates", index - 1))
    )
    return customers.withColumn("dates", F.array_max(gaps)).withColumnRenamed(
        "dates", "longest_gap_days"
    )
