"""Revenue by product, region, channel and time.

Date filters apply directly to the `data` column to allow partition pruning on stored tables.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bateia.functions.dates import month_index, month_start
from bateia.functions.money import line_cents, divide_money, revenue, sum_money
from bateia.operators.periods import Period
from bateia.operators.ranking import top_k
from bateia.operators.skew import join_null_safe
from bateia.operators.subtotals import (
    count_distinct_by_grouping_sets,
    cube_grouping_sets,
)
from bateia.plans.gold import gold_kpi_aggregates, roll_up
from bateia.schemas import GOLD_KEYS, GOLD_MEASURES

CUBE_DIMENSIONS = ("canal_venda", "origem_venda", "metodo_pagamento")


def top_products(gold: DataFrame, today: date, k: int = 10) -> DataFrame:
    """Return the top `k` products by revenue from the start of the current month onward, in descending order."""
    totals = roll_up(
        gold.filter(Period.current_month(today).contains()),
        ["produto", "categoria_produto"],
    ).select(
        "produto",
        "categoria_produto",
        F.col("faturamento_total").alias("receita_total"),
        F.col("total_itens_vendidos").alias("unidades_vendidas"),
        F.col("qtd_pedidos").alias("num_pedidos"),
    )
    tiebreakers = map(F.asc_nulls_last, ["produto", "categoria_produto"])
    return top_k(
        totals, [F.round("receita_total", 2).desc_nulls_last(), *tiebreakers], k
    )


def revenue_by_region(silver: DataFrame, period: Period) -> DataFrame:
    """Return revenue and unique customers per day and region, sorted by day, then by revenue descending."""
    totals = aggregate_revenue_and_customers(
        silver.filter(period.contains()), ["data", "regiao_cliente"]
    )
    return totals.orderBy(
        "data", F.desc_nulls_last("faturamento"), F.asc_nulls_last("regiao_cliente")
    )


def ticket_by_channel(silver: DataFrame, today: date, days: int = 30) -> DataFrame:
    """Return the average order value per channel from `days` days ago onward, in descending order."""
    channel_averages = average_ticket(
        silver.filter(Period.trailing_days(today, days).contains()), ["canal_venda"]
    )
    return channel_averages.orderBy(
        F.desc_nulls_last("ticket_medio"), F.asc_nulls_last("canal_venda")
    )


def aggregate_revenue_and_customers(
    silver: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate revenue and the exact distinct customer count by `keys`."""
    return silver.groupBy(*keys).agg(
        revenue().alias("faturamento"),
        F.count_distinct("id_cliente").alias("clientes_unicos"),
    )


def average_ticket(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Divide each group's total revenue by its distinct sale ID count, rounded to cents. Null if it has no IDs."""
    order_count = F.count_distinct("id_venda")
    return silver.groupBy(*keys).agg(
        divide_money(revenue(), order_count).alias("ticket_medio"),
        order_count.alias("total_pedidos"),
    )


def compute_rolling_average_ticket(
    silver: DataFrame, period: Period, days: int = 30
) -> DataFrame:
    """Compute the average order value per channel over each `as_of` date in `period` and the preceding `days` days.

    Distinct order counts are not additive across days, and exploding each row into all its windows would multiply
    the shuffle by 31 with the default window. Instead, each date of an order counts only toward windows that
    exclude the order's previous date. This makes the counts additive, so only daily aggregates are exploded.
    """
    previous_date = F.lag("data").over(
        Window.partitionBy("canal_venda", "id_venda").orderBy("data")
    )
    daily_totals = (
        silver.filter(period.extended_back(days).contains())
        .groupBy("canal_venda", "id_venda", "data")
        .agg(revenue().alias("revenue"))
        .withColumn(
            "counts_from", F.greatest("data", F.date_add(previous_date, days + 1))
        )
        .groupBy("canal_venda", "data", "counts_from")
        .agg(sum_money("revenue").alias("revenue"), F.count("id_venda").alias("orders"))
    )
    deduplicated_order_count = F.when(
        F.col("as_of") >= F.col("counts_from"), F.col("orders")
    ).otherwise(0)
    return (
        daily_totals.withColumn(
            "as_of", F.explode(F.sequence("data", F.date_add("data", days)))
        )
        .filter(period.contains("as_of"))
        .groupBy("as_of", "canal_venda")
        .agg(
            sum_money("revenue").alias("revenue"),
            F.sum(deduplicated_order_count).alias("orders"),
        )
        .withColumn("average_ticket", F.try_divide("revenue", "orders"))
    )


def build_monthly_rollup(gold: DataFrame) -> DataFrame:
    """Roll up Gold by month and product, with subtotals. `grain` distinguishes subtotal nulls from null keys."""
    keys = ["sale_month", "categoria_produto", "produto"]
    monthly_totals = roll_up(
        _drop_null_dates(gold), [month_start("data").alias("sale_month"), *keys[1:]]
    )
    grain = _grain_label(F.grouping_id(), ["product", "category", "month", "total"])
    return (
        monthly_totals.rollup(*keys)
        .agg(grain, *gold_kpi_aggregates())
        .select("grain", *keys, *GOLD_MEASURES)
    )


def unique_orders(silver: DataFrame) -> DataFrame:
    """Return Gold's order line count and the distinct order count at product, category and day grain.

    Each grain is computed from Silver because distinct counts are not additive: an order can span several products.
    """
    grouping_sets = [GOLD_KEYS, GOLD_KEYS[:2], GOLD_KEYS[:1]]
    counts = count_distinct_by_grouping_sets(
        silver,
        grouping_sets,
        "id_venda",
        "unique_orders",
        {"qtd_pedidos": F.count("id_venda")},
    )
    grain = _grain_label(F.col("rolled_up"), ["product", "category", "day"])
    return counts.select(grain, *GOLD_KEYS, "qtd_pedidos", "unique_orders")


def compute_category_growth(silver: DataFrame) -> DataFrame:
    """Compare each category's monthly revenue with the previous calendar month and the same month a year earlier."""
    sale_month = month_start("data").alias("sale_month")
    monthly_totals = (
        _drop_null_dates(silver)
        .groupBy(sale_month, "categoria_produto")
        .agg(revenue().alias("revenue"))
    )
    category_window = Window.partitionBy("categoria_produto").orderBy(
        month_index("sale_month")
    )
    lagged_revenue = {
        f"previous_{name}": F.max("revenue").over(
            category_window.rangeBetween(-lag_months, -lag_months)
        )
        for name, lag_months in (("month", 1), ("year", 12))
    }
    ratios = {
        f"{name}_ratio": F.when(
            F.round(f"previous_{name}", 2) != 0,
            F.try_divide("revenue", f"previous_{name}"),
        )
        for name in ("month", "year")
    }
    return monthly_totals.withColumns(lagged_revenue).withColumns(ratios)


def build_dashboard_cube(
    silver: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Build a cube of line counts, revenue, distinct orders and distinct customers over the dashboard dimensions.

    `rolled_up` is a bitmask of the dimensions a row aggregates over. The first dimension is the most significant bit.
    """
    grouping_sets = cube_grouping_sets(dimensions)
    join_keys = ["rolled_up", *dimensions]
    additive_measures = {"line_count": F.count("*"), "cents": F.sum(line_cents())}
    orders = count_distinct_by_grouping_sets(
        silver, grouping_sets, "id_venda", "orders", additive_measures
    )
    customers = count_distinct_by_grouping_sets(
        silver, grouping_sets, "id_cliente", "customers"
    )
    return join_null_safe(orders, customers, join_keys).select(
        *join_keys,
        "line_count",
        (F.col("cents") / 100).alias("revenue"),
        "orders",
        "customers",
    )


def _drop_null_dates(df: DataFrame) -> DataFrame:
    return df.filter(F.col("data").isNotNull())


def _grain_label(grouping_id: Column, labels: Sequence[str]) -> Column:
    """Map a rollup grouping ID to its grain label. `labels` must be ordered from finest to coarsest."""
    return F.get(F.lit(list(labels)), F.bit_count(grouping_id)).alias("grain")
