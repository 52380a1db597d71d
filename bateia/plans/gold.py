"""Gold: units, revenue and order lines per date, category and product.

All three measures are additive, so Gold can be rolled up to any coarser grain and updated incrementally
without rereading Silver. Null keys form their own groups.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bateia.functions.money import revenue, sum_money
from bateia.schemas import GOLD_COLUMNS, GOLD_KEYS, RECEIVED_AT


def compute_daily_kpis(sales: DataFrame) -> DataFrame:
    """Aggregate cleaned sale lines to the Gold grain."""
    return sales.groupBy(*GOLD_KEYS).agg(*sales_kpi_aggregates())


def roll_up(gold: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Sum the Gold measures by `keys`."""
    return gold.groupBy(*keys).agg(*gold_kpi_aggregates())


def sales_kpi_aggregates() -> list[Column]:
    """Return the KPI aggregates over sale lines. `qtd_pedidos` counts lines with a sale id, not distinct ids."""
    return [
        F.try_sum("quantidade").alias("total_itens_vendidos"),
        revenue().alias("faturamento_total"),
        F.count("id_venda").alias("qtd_pedidos"),
    ]


def gold_kpi_aggregates() -> list[Column]:
    """Return the KPI aggregates over Gold rows."""
    return [
        F.try_sum("total_itens_vendidos").alias("total_itens_vendidos"),
        sum_money("faturamento_total").alias("faturamento_total"),
        F.sum("qtd_pedidos").alias("qtd_pedidos"),
    ]


def build_version_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of Gold, with one cumulative version per key and arrival date.

    `sales` is Silver with its arrival timestamp. `valid_from` is inclusive. `valid_to` is exclusive, and null
    for the current version. Sale lines are pre-aggregated, so the window processes one row per arrival date.
    """
    arrivals = sales.groupBy(
        *GOLD_KEYS, F.to_date(RECEIVED_AT).alias("valid_from")
    ).agg(*sales_kpi_aggregates())
    version_window = Window.partitionBy(*GOLD_KEYS).orderBy("valid_from")
    running_window = version_window.rowsBetween(Window.unboundedPreceding, 0)
    return arrivals.select(
        *GOLD_KEYS,
        F.sum("total_itens_vendidos")
        .over(running_window)
        .alias("total_itens_vendidos"),
        sum_money("faturamento_total", over=running_window).alias("faturamento_total"),
        F.sum("qtd_pedidos").over(running_window).alias("qtd_pedidos"),
        "valid_from",
        F.lead("valid_from").over(version_window).alias("valid_to"),
    )


def get_gold_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the end-of-day Gold snapshot for `as_of`, given the output of `build_version_history`."""
    is_valid = (F.col("valid_from") <= as_of) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    )
    return history.filter(is_valid).select(*GOLD_COLUMNS)
