"""Boundary tests for audit thresholds, which random data rarely hits."""

from datetime import date, timedelta

from bateia.operators.periods import Period
from bateia.plans.lookups import STATE_CODES
from bateia.quality import bronze, deliveries
from bateia.reports.products import assign_abc_classes
from tests.support import make_bronze_df, collect_rows, sale, make_silver_df


def test_price_exactly_at_threshold_is_not_an_outlier(spark):
    # Per product: (median price, exactly one third of the median, exactly three times the median).
    cases = [(0.3, 0.1, 0.9), (29.7, 9.9, 89.1), (2.1, 0.7, 6.3), (3.3, 1.1, 9.9)]
    sales, expected = [], []
    for product_id, (median, low, high) in enumerate(cases):
        outlier_prices = [round(low - 0.01, 2), round(high + 0.01, 2)]
        sales += [
            sale(id_produto=product_id, preco_unitario=price)
            for price in (median, low, high, *outlier_prices)
        ]
        expected += [(product_id, price, median) for price in outlier_prices]
    outliers_df = bronze.find_price_outliers(make_bronze_df(spark, *sales))
    assert (
        collect_rows(outliers_df, "id_produto", "preco_unitario", "median_price")
        == expected
    )


def test_product_starting_at_abc_boundary_is_assigned_to_next_class(spark):
    sales = [
        sale(produto=name, preco_unitario=price)
        for name, price in (("a", 0.8), ("b", 0.15), ("c", 0.05))
    ]
    classes_df = assign_abc_classes(make_silver_df(spark, *sales))
    assert collect_rows(classes_df, "produto", "abc_class") == [
        ("a", "A"),
        ("b", "B"),
        ("c", "C"),
    ]


def test_volume_anomaly_requires_minimum_baseline_and_ratio_outside_bounds(spark):
    day = date(2024, 1, 29)
    baseline_counts = [8, 12, 0, 99]
    current_counts = {"silent": 0, "low": 4, "half": 5, "twice": 20, "high": 21}
    counts_by_channel = {
        channel: [current, *baseline_counts]
        for channel, current in current_counts.items()
    } | {"small": [99, 9, 9, 10, 10]}
    sales = [
        sale(day - timedelta(weeks=weeks_ago), canal_venda=channel)
        for channel, counts in counts_by_channel.items()
        for weeks_ago, count in enumerate(counts)
        for _ in range(count)
    ]
    result_df = deliveries.detect_volume_anomalies(
        make_silver_df(spark, *sales), Period(day, day)
    )
    assert dict(collect_rows(result_df, "canal_venda", "status")) == {
        **{"silent": "low", "low": "low", "high": "high"},
        **dict.fromkeys(["half", "twice", "small"], "ok"),
    }


def test_suggests_state_codes_from_builtin_lookup(spark):
    sales = [
        sale(uf_cliente=value) for value in ("Pará", " PARA", "pa", "Parana", "Par")
    ]
    unmapped_df = bronze.find_unmapped_states(
        make_bronze_df(spark, *sales), STATE_CODES
    )
    assert dict(collect_rows(unmapped_df, "raw_value", "suggested_uf")) == {
        " PARA": "PA",
        "pa": "PA",
        "Parana": "PR",
        "Par": None,
    }


def test_profiles_empty_table_and_reports_no_drift_for_unchanged_schema(spark):
    assert collect_rows(
        bronze.profile_columns(make_bronze_df(spark), ["ano", "produto"])
    ) == [
        ("ano", 0, 0, 0, None, None, None, None),
        ("produto", 0, 0, 0, 0, None, None, None),
    ]
    assert bronze.measure_drift_impact(make_bronze_df(spark, sale())).isEmpty()
