"""Boundary tests for reports and audits, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from bateia.learning.features import customer_features
from bateia.operators.periods import Period
from bateia.plans.gold import compute_daily_kpis
from bateia.plans.identities import (
    resolve_customer_identities,
    first_arrivals,
    resolve_product_aliases,
)
from bateia.quality.bronze import find_category_gaps, summarise_date_time_issues
from bateia.quality.deliveries import compute_daily_sla
from bateia.reports.customers import aggregate_by_demographics, compute_cohort_retention
from bateia.reports.products import compute_association_rules
from bateia.reports.sales import (
    compute_category_growth,
    build_dashboard_cube,
    build_monthly_rollup,
    compute_rolling_average_ticket,
    unique_orders,
)
from tests.support import make_bronze_df, collect_rows, sale, make_silver_df

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
NULL_DATE_PARTS = {"ano": None, "mes": None, "dia": None}


def offset_date(days: int) -> date:
    return JAN + timedelta(days=days)


def test_sale_id_on_multiple_dates_counts_once_per_window(spark):
    sales = [
        sale(JAN, id_venda=1),
        sale(offset_date(30), id_venda=1),
        sale(JAN, id_venda=2),
        sale(offset_date(31), id_venda=2),
    ]
    average_ticket_df = compute_rolling_average_ticket(
        make_silver_df(spark, *sales), Period(offset_date(30), offset_date(31))
    )
    assert collect_rows(
        average_ticket_df, "as_of", "revenue", "orders", "average_ticket"
    ) == [
        (offset_date(30), 300.0, 2, 150.0),
        (offset_date(31), 200.0, 2, 100.0),
    ]


def test_cohort_retention_omits_inactive_months(spark):
    purchases = [
        (1, date(2023, 12, 31)),
        (1, JAN),
        (1, offset_date(30)),
        (1, MAR),
        (2, JAN),
        (3, FEB),
        (None, JAN),
    ]
    silver_df = make_silver_df(
        spark, *(sale(day, id_cliente=customer_id) for customer_id, day in purchases)
    )
    assert collect_rows(compute_cohort_retention(silver_df, Period(JAN, MAR))) == [
        (JAN, 0, 2, 2, 1.0, 300.0),
        (JAN, 2, 1, 2, 0.5, 100.0),
        (FEB, 0, 1, 1, 1.0, 100.0),
    ]


def test_growth_compares_calendar_months_and_avoids_division_by_zero(spark):
    prices = {
        date(2023, 3, 9): 50.0,
        date(2023, 12, 9): 0.0,
        JAN: 80.0,
        MAR: 100.0,
        date(2024, 4, 30): 25.0,
    }
    growth_df = compute_category_growth(
        make_silver_df(
            spark, *(sale(day, preco_unitario=price) for day, price in prices.items())
        )
    )
    assert collect_rows(
        growth_df,
        "sale_month",
        "previous_month",
        "month_ratio",
        "previous_year",
        "year_ratio",
    ) == [
        (date(2023, 3, 1), None, None, None, None),
        (date(2023, 12, 1), None, None, None, None),
        (JAN, 0.0, None, None, None),
        (MAR, None, None, 50.0, 2.0),
        (date(2024, 4, 1), 100.0, 0.25, None, None),
    ]


def test_out_of_range_ages_get_null_band_and_invalid_ratings_are_excluded(spark):
    ages_and_ratings = [(0, 0), (121, 10), (None, None), (1, 1), (9, 4), (120, 5)]
    silver_df = make_silver_df(
        spark,
        *(sale(idade_cliente=age, avaliacao=rating) for age, rating in ages_and_ratings)
    )
    assert collect_rows(
        aggregate_by_demographics(silver_df),
        "age_band",
        "revenue",
        "customers",
        "ratings",
        "mean_rating",
    ) == [
        (0, 200.0, 1, 2, 2.5),
        (120, 100.0, 1, 1, 5.0),
        (None, 300.0, 1, 0, None),
    ]


def test_customer_features_ignore_later_sales_and_break_ties_by_name(spark):
    sales = [
        sale(JAN, id_venda=1, categoria_produto="B", avaliacao=2),
        sale(JAN, id_venda=1, categoria_produto="A", avaliacao=10),
        sale(offset_date(20), id_venda=2, categoria_produto="B", avaliacao=3),
        sale(offset_date(25), id_venda=None, categoria_produto="A", avaliacao=None),
        sale(FEB, id_venda=3, categoria_produto="B"),
        sale(offset_date(30), id_cliente=11, categoria_produto="C"),
    ]
    assert collect_rows(
        customer_features(make_silver_df(spark, *sales), Period(JAN, offset_date(30)))
    ) == [
        (10, 5, 2, 400.0, 20, 2.5, "A"),
        (11, 0, 1, 100.0, None, 5.0, "C"),
    ]


def test_product_with_new_name_and_id_inherits_original_category(spark):
    products = [
        (3, "old"),
        (3, "new"),
        (3, "new"),
        (2, "new"),
        (2, "newer"),
        (9, "alone"),
        (9, " "),
        (None, "alone"),
    ]
    bronze_df = make_bronze_df(
        spark,
        *(sale(id_produto=product_id, produto=name) for product_id, name in products)
    )
    assert collect_rows(resolve_product_aliases(bronze_df, {"old": "A"})) == [
        (2, "new", 1, 2, "A"),
        (2, "newer", 1, 2, "A"),
        (3, "new", 2, 2, "A"),
        (3, "old", 1, 2, "A"),
        (9, "alone", 1, 9, None),
    ]


def test_accounts_link_across_city_changes_but_not_accent_variants_or_empty_names(
    spark,
):
    accounts = [
        (5, "José", "X"),
        (4, " JOSÉ ", "x"),
        (4, "José", "Y"),
        (3, "josé", "Y"),
        (2, "Jose", "X"),
    ]
    accounts += [(7, "", "X"), (8, "", "X")]
    bronze_df = make_bronze_df(
        spark,
        *(
            sale(id_cliente=i, nome_cliente=name, cidade_cliente=city)
            for i, name, city in accounts
        )
    )
    assert collect_rows(
        resolve_customer_identities(bronze_df), "id_cliente", "person_id", "accounts"
    ) == [
        (2, 2, 1),
        (3, 3, 3),
        (4, 3, 3),
        (5, 3, 3),
        (7, 7, 1),
        (8, 8, 1),
    ]


def test_row_arriving_exactly_at_sla_deadline_is_late(spark):
    deadline = datetime(2024, 1, 2, 2)
    sales = [
        sale(JAN, recebido_em=deadline - datetime.resolution),
        sale(JAN, recebido_em=deadline),
    ]
    sales += [sale(offset_date(2), recebido_em=datetime(2024, 1, 9))]
    assert collect_rows(
        compute_daily_sla(
            make_silver_df(spark, *sales, keep=["recebido_em"]),
            Period(JAN, offset_date(2)),
        )
    ) == [
        (JAN, 2, 1, 1, 1, True),
        (offset_date(1), 0, 0, 0, None, False),
        (offset_date(2), 1, 0, 1, 6, False),
    ]


def test_rows_are_classified_by_first_matching_date_time_issue(spark):
    sales = [
        sale(),
        sale(dia=16, horario=None),
        sale(ano=2099, dia=None, horario="24:00:00"),
        sale(mes=2, dia=30),
    ]
    assert collect_rows(
        summarise_date_time_issues(
            make_bronze_df(spark, *sales, sale(quantidade=2**31))
        )
    ) == [
        (JAN, "future", "missing", 1, 100.0),
        (JAN, "guessed", "invalid", 1, 100.0),
        (JAN, "invalid", "ok", 1, 100.0),
        (JAN, "ok", "ok", 2, 100.0),
    ]


def test_rollup_distinguishes_null_key_from_subtotal(spark):
    sales = [
        sale(produto=None, categoria_produto="A"),
        sale(produto="p", categoria_produto="A", quantidade=2),
    ]
    rollup_df = build_monthly_rollup(
        compute_daily_kpis(make_silver_df(spark, *sales, sale(**NULL_DATE_PARTS)))
    )
    assert collect_rows(rollup_df) == [
        ("category", JAN, "A", None, 3, 300.0, 2),
        ("month", JAN, None, None, 3, 300.0, 2),
        ("product", JAN, "A", "p", 2, 200.0, 1),
        ("product", JAN, "A", None, 1, 100.0, 1),
        ("total", None, None, None, 3, 300.0, 2),
    ]


def test_multi_product_sale_counts_as_one_order(spark):
    line_items = [(1, "p"), (1, "p"), (1, "q"), (2, "q"), (None, "q")]
    counts_df = unique_orders(
        make_silver_df(
            spark,
            *(sale(id_venda=sale_id, produto=name) for sale_id, name in line_items)
        )
    )
    assert collect_rows(
        counts_df, "grain", "produto", "qtd_pedidos", "unique_orders"
    ) == [
        ("category", None, 4, 2),
        ("day", None, 4, 2),
        ("product", "p", 2, 1),
        ("product", "q", 2, 2),
    ]


def test_deduplication_keeps_earliest_arrival_and_treats_nulls_as_equal(spark):
    early = datetime(2024, 1, 15)
    late = datetime(2024, 3, 1)
    sales = [
        sale(avaliacao=None, recebido_em=late),
        sale(avaliacao=None, recebido_em=early),
        sale(recebido_em=late),
    ]
    deduplicated_df = first_arrivals(make_bronze_df(spark, *sales))
    assert collect_rows(deduplicated_df, "avaliacao", "recebido_em", "copies") == [
        (5, late, 1),
        (None, early, 2),
    ]


def test_category_gaps_flag_missing_and_conflicting_lookup_entries(spark):
    categories_by_product = {
        "agreed": ["A", None],
        "tied": ["B", "A", "", ""],
        "unlisted": ["A"],
        "unsaid": [None, ""],
    }
    sales = (
        sale(produto=name, categoria_produto=category)
        for name, categories in categories_by_product.items()
        for category in categories
    )
    assert collect_rows(
        find_category_gaps(
            make_bronze_df(spark, *sales), {"agreed": "A", "tied": "B", "unsaid": "A"}
        )
    ) == [
        ("agreed", 2, 1, "A", 1, "A", "ok"),
        ("tied", 4, 0, "A", 1, "B", "conflict"),
        ("unlisted", 1, 0, "A", 1, None, "missing"),
        ("unsaid", 2, 1, None, 0, "A", "ok"),
    ]


def test_association_rules_require_min_support_and_count_rare_product_baskets(spark):
    baskets = {
        1: [1, 2, 2],
        2: [1, 2, 3],
        3: [1, 2, 3],
        4: [1],
        5: [4],
        6: [3, None],
        None: [1, 3],
    }
    sales_df = make_bronze_df(
        spark,
        *(
            sale(id_venda=sale_id, id_produto=item)
            for sale_id, items in baskets.items()
            for item in items
        )
    )
    assert collect_rows(compute_association_rules(sales_df)) == [
        (1, 2, 3, 0.75, pytest.approx(1.5)),
        (2, 1, 3, 1.0, pytest.approx(1.5)),
    ]


def test_cube_distinguishes_null_value_from_aggregated_dimension(spark):
    line_items = [("Site", 1, 10), (None, 1, 10), (None, 2, None)]
    silver_df = make_silver_df(
        spark,
        *(
            sale(canal_venda=channel, id_venda=sale_id, id_cliente=customer_id)
            for channel, sale_id, customer_id in line_items
        )
    )
    assert collect_rows(build_dashboard_cube(silver_df, ["canal_venda"])) == [
        (0, "Site", 1, 100.0, 1, 1),
        (0, None, 2, 200.0, 2, 1),
        (1, None, 3, 300.0, 2, 1),
    ]
