"""Tests that the approximate reports stay within their error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from bateia.jobs.marts import load_customer_sketches
from bateia.operators.periods import Period
from bateia.reports import queries, sketches, sql
from tests.support import collect_rows, run_sql, sale, make_silver_df


@pytest.fixture(params=["odd", "given"])
def folder(request) -> str:
    if request.param == "odd":
        return request.getfixturevalue("odd_tables")
    return str(request.getfixturevalue("given_tables") / "sf0.1")


def assert_frequent(rows, exact_counts: dict, min_share: float = 0.001):
    total = sum(exact_counts.values())
    estimates = {customer: estimate for customer, estimate, _ in rows}
    assert len(estimates) == len(rows) and {row[2] for row in rows} == {total}
    assert {
        customer
        for customer, count in exact_counts.items()
        if count > min_share * total
    } <= set(estimates)
    for customer, estimate in estimates.items():
        assert exact_counts[customer] >= min_share * total / 2
        assert abs(estimate - exact_counts[customer]) <= min_share * total / 2


def test_unique_customer_estimates_are_within_three_percent(spark, folder):
    estimated = collect_rows(queries.estimate_unique_customers(spark, folder))
    exact = collect_rows(run_sql(folder, sql.MONTHLY_UNIQUE_CUSTOMERS))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(actual[3] - expected[3]) <= max(1, 0.03 * expected[3])
        for actual, expected in zip(estimated, exact)
    )


def test_stored_sketches_support_arbitrary_date_ranges(spark, lake):
    days = [date(2024, 1, 30), date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 2)]
    sales = [
        sale(day, id_cliente=customer)
        for i, day in enumerate(days)
        for customer in (0, i + 1)
    ]
    sales.append(sale(days[1], id_cliente=None, regiao_cliente=None))
    sketch_table = lake.customer_sketches
    period = Period(days[1], days[2])
    load_customer_sketches(make_silver_df(spark, *sales[:2]), sketch_table)
    load_customer_sketches(make_silver_df(spark, *sales), sketch_table, period)
    assert sketch_table.read().count() == 5
    assert collect_rows(
        sketches.unique_customers(sketch_table.read(), period, monthly=False)
    ) == [("Sudeste", 4, 3), (None, 1, 0)]


def test_percentiles_are_actual_order_values_within_rank_error(spark, folder):
    order_values = dict(collect_rows(run_sql(folder, sql.SORTED_ORDER_VALUES)))
    estimated = collect_rows(queries.estimate_order_value_percentiles(spark, folder))
    assert {row[0]: row[1] for row in estimated} == {
        channel: len(values) for channel, values in order_values.items()
    }
    for channel, count, *percentiles in estimated:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            tolerance = 1e-9 * max(1, abs(value))
            min_rank = bisect_left(order_values[channel], value - tolerance) + 1
            max_rank = bisect_right(order_values[channel], value + tolerance)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.001 * count + 1)
                <= quantile * count
                <= max_rank + (0.001 * count + 1)
            )


def test_frequent_customers(spark, folder):
    exact_counts = dict(collect_rows(run_sql(folder, sql.LINES_PER_CUSTOMER)))
    assert_frequent(
        collect_rows(queries.estimate_frequent_customers(spark, folder)), exact_counts
    )


@pytest.mark.parametrize("layout", ["heavy first", "heavy last", "mixed"])
def test_frequent_customers_when_cardinality_exceeds_sketch_capacity(spark, layout):
    # IDs 0-99 just exceed the frequency threshold, 100-199 are just under half of it, and all others occur once.
    row_id = F.col("id")
    customer_id = (
        F.when(row_id < 40_100, row_id % 100)
        .when(row_id < 60_000, 100 + row_id % 100)
        .otherwise(row_id)
    )
    start, stop, step = (399_999, -1, -1) if layout == "heavy last" else (0, 400_000, 1)
    df = spark.range(start, stop, step, numPartitions=3).select(
        customer_id.alias("id_cliente")
    )
    df = df.repartition(7) if layout == "mixed" else df
    assert_frequent(
        collect_rows(sketches.find_frequent_customers(df)),
        dict(collect_rows(df.groupBy("id_cliente").count())),
    )


def test_no_frequent_customers_when_all_ids_are_null(spark):
    assert (
        sketches.find_frequent_customers(
            make_silver_df(spark, sale(id_cliente=None)).repartition(2)
        ).collect()
        == []
    )
