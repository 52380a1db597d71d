"""Star schema built from Silver for BI tools: a fact table at sale line grain and five dimensions.

Surrogate keys are hashes of the dimension attributes, so the fact table is a projection of Silver that needs
no key lookup joins, and keys are stable across loads. Customer attributes that can change between sales
(age, city, state) go in a separate `profile` dimension, which records their values at the time of sale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.functions.dates import month_start
from bateia.functions.money import line_revenue, sum_money
from bateia.plans.customers import latest_value

HASHED_DIMENSIONS = {
    "product": ("id_produto", "produto", "categoria_produto"),
    "channel": ("canal_venda", "origem_venda", "metodo_pagamento"),
    "profile": (
        "genero_cliente",
        "idade_cliente",
        "cidade_cliente",
        "uf_cliente",
        "regiao_cliente",
    ),
}

# Sentinel date key for rows with a null date.
UNKNOWN_DATE_KEY = 0


def fact_sales(silver: DataFrame) -> DataFrame:
    """Build the fact table with each sale line's measures and a non-null foreign key to every dimension."""
    return silver.select(
        "id_venda",
        _date_key(),
        _customer_key(),
        *map(_hashed_key, HASHED_DIMENSIONS),
        "horario",
        "quantidade",
        "preco_unitario",
        line_revenue().alias("revenue"),
        "avaliacao",
        "data",
    )


def build_dimensions(silver: DataFrame) -> dict[str, DataFrame]:
    """Return the dimension tables by name. Each table's key column is `<name>_key`."""
    hashed_dimensions = {
        name: silver.select(*attributes)
        .distinct()
        .select(_hashed_key(name), *attributes)
        for name, attributes in HASHED_DIMENSIONS.items()
    }
    return {
        "date": _build_date_dimension(silver),
        "customer": _build_customer_dimension(silver),
        **hashed_dimensions,
    }


def revenue_by_month_category_and_channel(
    fact_df: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_channel: DataFrame,
) -> DataFrame:
    """Sum sales by month, category and channel. Facts are pre-aggregated by join key to avoid skewed joins."""
    totals_df = fact_df.groupBy("date_key", "product_key", "channel_key").agg(
        F.count("*").alias("line_count"),
        F.sum("quantidade").alias("units"),
        sum_money("revenue").alias("revenue"),
    )
    totals_df = (
        totals_df.join(dim_date, "date_key")
        .join(dim_product, "product_key")
        .join(dim_channel, "channel_key")
    )
    return totals_df.groupBy("sale_month", "categoria_produto", "canal_venda").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("units").alias("units"),
        sum_money("revenue").alias("revenue"),
    )


def _build_date_dimension(silver: DataFrame) -> DataFrame:
    """Generate a row for every day of each month with sales, so that charts include days without sales."""
    months_df = silver.select(month_start("data").alias("month")).distinct()
    days_df = months_df.select(
        F.explode_outer(F.sequence("month", F.last_day("month"))).alias("data")
    )
    return days_df.select(
        _date_key(),
        "data",
        F.year("data").alias("year"),
        F.quarter("data").alias("quarter"),
        month_start("data").alias("sale_month"),
        F.dayofmonth("data").alias("day_of_month"),
        (F.weekday("data") + 1).alias("iso_weekday"),
        (F.weekday("data") >= 5).alias("is_weekend"),
    )


def _build_customer_dimension(silver: DataFrame) -> DataFrame:
    customers_df = silver.groupBy("id_cliente").agg(
        latest_value("nome_cliente").alias("nome_cliente"),
        latest_value("uf_cliente").alias("estado"),
        F.min("data").alias("first_purchase"),
    )
    has_id = F.col("id_cliente").isNotNull()
    attributes = (
        F.when(has_id, F.col(name)).alias(name)
        for name in ("nome_cliente", "estado", "first_purchase")
    )
    return customers_df.select(_customer_key(), "id_cliente", *attributes)


def _date_key() -> Column:
    yyyymmdd = F.year("data") * 10_000 + F.month("data") * 100 + F.dayofmonth("data")
    return F.coalesce(yyyymmdd, F.lit(UNKNOWN_DATE_KEY)).alias("date_key")


def _customer_key() -> Column:
    """Return the customer ID, or the minimum bigint if null. A 64-bit hash risks collisions at this cardinality."""
    return F.coalesce("id_cliente", F.lit(-(2**63))).alias("customer_key")


def _hashed_key(dimension: str) -> Column:
    """Hash the attributes and their null flags. `xxhash64` skips nulls, so (a, null) would otherwise match (null, a)."""
    attributes = HASHED_DIMENSIONS[dimension]
    return F.xxhash64(
        *attributes, *(F.col(name).isNull() for name in attributes)
    ).alias(f"{dimension}_key")
