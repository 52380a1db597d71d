"""The Gold customer table, with one row per customer id, and the customer state history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bateia.functions.money import revenue

_NULLS_LAST_SENTINEL = 2**31 - 1


def build_customer_table(silver: DataFrame) -> DataFrame:
    """Compute each customer's current state, first and last purchase dates, distinct order count and revenue."""
    return (
        filter_identified_sales(silver)
        .groupBy("id_cliente")
        .agg(
            latest_value("uf_cliente").alias("estado"),
            F.min("data").alias("first_purchase"),
            F.max("data").alias("last_purchase"),
            F.count_distinct("id_venda").alias("orders"),
            revenue().alias("revenue"),
        )
    )


def get_daily_states(sales: DataFrame) -> DataFrame:
    """Return the `horario` and `uf_cliente` of the latest sale line with a non-null state, per customer and date.

    Lines with a null customer or date are excluded. Results from several batches can be merged by reapplying
    this function to their union.
    """
    grouped = sales.dropna(subset=["id_cliente", "data", "uf_cliente"]).groupBy(
        "id_cliente", "data"
    )
    return grouped.agg(
        F.max("horario").alias("horario"),
        latest_value("uf_cliente").alias("uf_cliente"),
    )


def build_state_history(daily_states: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's `estado` from the output of `get_daily_states`.

    `valid_from` is inclusive. `valid_to` is exclusive, and null for the current record. The input has one row
    per customer and date, so window partitions stay small even for shared accounts.
    """
    window = Window.partitionBy("id_cliente").orderBy("data")
    flagged = daily_states.withColumn(
        "_moved", ~F.lag("uf_cliente").over(window).eqNullSafe(F.col("uf_cliente"))
    )
    return flagged.filter("_moved").select(
        "id_cliente",
        F.col("data").alias("valid_from"),
        F.lead("data").over(window).alias("valid_to"),
        F.col("uf_cliente").alias("estado"),
    )


def get_states_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the `estado` record that was valid for each customer on `as_of`."""
    return history.filter(
        (F.col("valid_from") <= as_of)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of))
    )


def filter_identified_sales(sales: DataFrame) -> DataFrame:
    """Return the sale lines with a non-null customer id."""
    return sales.filter(F.col("id_cliente").isNotNull())


def latest_value(
    column: str, date_column: str = "data", time_column: str = "horario"
) -> Column:
    """Aggregate `column` to its value in the latest row. Ties resolve to the minimum value; nulls always sort last.

    Unlike a window, an aggregate reduces a shared account with millions of rows before the shuffle.
    """
    return F.min(latest_first_sort_key(column, date_column, time_column))["value"]


def latest_first_sort_key(
    column: str, date_column: str = "data", time_column: str = "horario"
) -> Column:
    """Build a struct containing `column` that sorts the latest row first. Its minimum can be re-aggregated."""
    return F.struct(
        F.coalesce(-F.unix_date(date_column), F.lit(_NULLS_LAST_SENTINEL)).alias("day"),
        F.coalesce(-F.unix_seconds(time_column), F.lit(_NULLS_LAST_SENTINEL)).alias(
            "time"
        ),
        F.col(column).isNull().alias("missing"),
        F.col(column).alias("value"),
    )
