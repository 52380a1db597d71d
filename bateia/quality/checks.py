"""Post-load data quality checks, run individually or together as a quality gate before Gold.

For pre-aggregated input (see `preaggregate_for_checks`), `weight` names the column holding the original row count.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.operators.periods import Period
from bateia.operators.skew import join_null_safe
from bateia.plans.gold import sales_kpi_aggregates, roll_up

LINE_COUNT = "line_count"
_CHECKED_COLUMNS = ("categoria_produto", "produto", "uf_cliente")


class QualityGateError(RuntimeError):
    """Raised when a quality gate check fails and `stop_on_failure` is set."""


@dataclass(frozen=True)
class Limits:
    """Pass/fail thresholds for the quality gate."""

    min_bronze_rows: int = 1
    max_row_count_difference: int = 0
    min_previous_day_rows: int = 1
    max_null_categories: int = 0
    max_invalid_states: int = 0


def lacks_category() -> Column:
    """Return a predicate for null categories. Empty strings are not treated as missing."""
    return F.col("categoria_produto").isNull()


def has_invalid_state() -> Column:
    """Return a predicate for state codes that are null or not two characters long."""
    return F.col("uf_cliente").isNull() | (F.length("uf_cliente") != 2)


def preaggregate_for_checks(silver: DataFrame) -> DataFrame:
    """Aggregate rows that share a date and are equivalent for every check into one row with a `LINE_COUNT`."""
    failure_columns = {
        "lacks_category": lacks_category(),
        "product": F.when(lacks_category(), F.col("produto")),
        "has_invalid_state": has_invalid_state(),
        "state": F.when(has_invalid_state(), F.col("uf_cliente")),
    }
    # Count first, because aggregating strings directly would force a sort of the entire input.
    counts_df = (
        silver.withColumn("produto", failure_columns["product"])
        .groupBy("data", *_CHECKED_COLUMNS)
        .count()
    )
    sample_values = (F.min(name).alias(name) for name in _CHECKED_COLUMNS)
    grouped = counts_df.withColumns(failure_columns).groupBy("data", *failure_columns)
    return grouped.agg(*sample_values, F.sum("count").alias(LINE_COUNT)).drop(
        *failure_columns
    )


def freshness(silver: DataFrame, today: date, weight: str | None = None) -> DataFrame:
    """Return a single-row count of the rows dated yesterday, which today's load should have delivered."""
    return silver.filter(Period.previous_day(today).contains()).agg(
        _lines(weight).alias("registros_hoje")
    )


def null_categories(silver: DataFrame, weight: str | None = None) -> DataFrame:
    """Count rows with a null category per product, sorted by descending count."""
    counts_df = (
        silver.filter(lacks_category())
        .groupBy("produto")
        .agg(_lines(weight).alias("qtd_nulos"))
    )
    return counts_df.orderBy(F.desc("qtd_nulos"), F.asc_nulls_last("produto"))


def invalid_states(silver: DataFrame, weight: str | None = None) -> DataFrame:
    """Count rows per invalid state code."""
    return (
        silver.filter(has_invalid_state())
        .groupBy("uf_cliente")
        .agg(_lines(weight).alias("qtd"))
    )


def count_layer_rows(
    layers: Mapping[str, DataFrame], weight: str | None = None
) -> DataFrame:
    """Return one row per named table with its row count. The Bronze and Silver counts should match."""
    total = _lines(weight).alias("total")
    count_dfs = (
        df.select(F.lit(name).alias("camada"), total) for name, df in layers.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


def reconcile_gold_with_silver(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Compare Silver and Gold totals for each Silver date. `in_sync` is false if Gold is stale or lacks the date."""

    def select_totals(df: DataFrame, layer: str) -> DataFrame:
        return df.select(
            "data",
            F.col("total_itens_vendidos").alias(f"{layer}_units"),
            F.col("qtd_pedidos").alias(f"{layer}_orders"),
            F.col("faturamento_total").alias(f"{layer}_revenue"),
        )

    silver_totals = select_totals(
        silver.groupBy("data").agg(*sales_kpi_aggregates()), "silver"
    )
    joined = join_null_safe(
        silver_totals, select_totals(roll_up(gold, ["data"]), "gold"), ["data"], "left"
    )
    counts_match = joined.silver_units.eqNullSafe(
        joined.gold_units
    ) & joined.silver_orders.eqNullSafe(joined.gold_orders)
    both_revenues_null = joined.silver_revenue.isNull() & joined.gold_revenue.isNull()
    revenue_matches = F.coalesce(
        F.abs(joined.silver_revenue - joined.gold_revenue) < 0.005, both_revenues_null
    )
    return joined.withColumn("in_sync", counts_match & revenue_matches)


def run_quality_gate(
    bronze: DataFrame,
    silver: DataFrame,
    today: date,
    limits: Limits = Limits(),
    *,
    stop_on_failure: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Run five checks in one pass over each layer, reporting each check's `observed` count and `passed` flag.

    With `stop_on_failure`, a failed check raises `QualityGateError`. Input rows are never dropped or modified.
    """
    counts_df = silver.select(
        bronze.select(_lines(weight)).scalar().alias("bronze_rows"),
        _lines(weight).alias("silver_rows"),
        _lines(weight, Period.previous_day(today).contains()).alias(
            "previous_day_rows"
        ),
        _lines(weight, lacks_category()).alias("null_categories"),
        _lines(weight, has_invalid_state()).alias("invalid_states"),
    ).withColumn("row_count_difference", F.col("bronze_rows") - F.col("silver_rows"))
    pass_conditions = {
        "bronze_rows": F.col("bronze_rows") >= limits.min_bronze_rows,
        "row_count_difference": F.abs("row_count_difference")
        <= limits.max_row_count_difference,
        "previous_day_rows": F.col("previous_day_rows") >= limits.min_previous_day_rows,
        "null_categories": F.col("null_categories") <= limits.max_null_categories,
        "invalid_states": F.col("invalid_states") <= limits.max_invalid_states,
    }
    checks = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(name).alias("observed"),
            passed.alias("passed"),
        )
        for name, passed in pass_conditions.items()
    )
    report_df = counts_df.select(F.inline(F.array(*checks)))
    if not stop_on_failure:
        return report_df
    results = report_df.collect()
    if failures := [
        f"{check.check_name} is {check.observed}"
        for check in results
        if not check.passed
    ]:
        raise QualityGateError(f"Quality gate failed: {', '.join(failures)}")
    return silver.sparkSession.createDataFrame(results, report_df.schema)


def _lines(weight: str | None, condition: Column | None = None) -> Column:
    """Build a row count aggregate, optionally weighted by `weight` and filtered by `condition`."""
    if weight is None:
        return F.count("*") if condition is None else F.count_if(condition)
    return F.coalesce(
        F.sum(weight if condition is None else F.when(condition, F.col(weight))),
        F.lit(0),
    )
