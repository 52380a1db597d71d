"""Queries that compute each layer and cleaning step from a folder of source tables, without persisting results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.dataset import SalesData
from bateia.functions.dates import date_from_parts
from bateia.operators.schema import enforce_schema
from bateia.plans import gold, identities, silver
from bateia.schemas import SILVER_SCHEMA


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Silver layer, with one cleaned row per Bronze row."""
    return SalesData(spark, folder).silver


def silver_from_changed_layout(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Build the 19 Silver columns from a source with schema drift (added, dropped, reordered and retyped columns)."""
    data = SalesData(spark, folder)
    return silver.to_silver(data.drifted, data.lookups, strict=strict)


def sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's date parts, the derived sale date, and a strict date that requires all three parts."""
    strict_date = date_from_parts(*map(F.col, silver.DATE_PARTS), strict=True)
    dated_df = silver.with_sale_date(SalesData(spark, folder).bronze)
    return dated_df.select(
        "id_venda", *silver.DATE_PARTS, "data", strict_date.alias("strict_date")
    )


def sale_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's raw and parsed time of day."""
    times_df = SalesData(spark, folder).bronze.select(
        "id_venda", F.col("horario").alias("raw_value"), "horario"
    )
    return silver.with_parsed_time(times_df)


def dated_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Return Bronze with year, month and day replaced by a single date column."""
    return silver.with_sale_date(SalesData(spark, folder).bronze).drop(
        *silver.DATE_PARTS
    )


def bronze_in_silver_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Conform Bronze to the Silver schema without applying lookups."""
    sales = (
        SalesData(spark, folder)
        .bronze.transform(silver.with_sale_date)
        .transform(silver.with_parsed_time)
    )
    return enforce_schema(sales, SILVER_SCHEMA)


def state_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's raw state value and mapped state code."""
    data = SalesData(spark, folder)
    states_df = data.bronze.select(
        "id_venda", F.col("uf_cliente").alias("raw_value"), "uf_cliente"
    )
    return silver.with_state_codes(states_df, data.states)


def filled_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's category before and after filling nulls from the lookup."""
    data = SalesData(spark, folder)
    raw_category = F.col("categoria_produto").alias("raw_value")
    sales = data.bronze.select("id_venda", "produto", raw_category, "categoria_produto")
    return silver.with_categories(sales, data.categories)


def gold_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Gold layer: units, revenue and order line count per date, category and product."""
    return SalesData(spark, folder).gold


def product_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the Gold KPIs by category and product across all dates."""
    return gold.roll_up(SalesData(spark, folder).gold, ["categoria_produto", "produto"])


def product_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the IDs and names that refer to the same product."""
    data = SalesData(spark, folder)
    return identities.resolve_product_aliases(data.bronze, data.categories)


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the customer accounts that belong to the same person."""
    return identities.resolve_customer_identities(SalesData(spark, folder).bronze)
