"""Test core reports and quality checks across both layers against hand-computed results for ten edge-case sale rows."""

from datetime import date

import pytest

from bateia.operators.periods import Period
from bateia.plans.customers import build_customer_table
from bateia.plans.gold import compute_daily_kpis
from bateia.quality import checks
from bateia.reports import customers, sales
from tests.support import make_bronze_df, collect_rows, sale, make_silver_df

TODAY = date(2024, 1, 16)

COLUMNS = (
    *(
        "id_venda",
        "ano",
        "mes",
        "dia",
        "horario",
        "canal_venda",
        "produto",
        "categoria_produto",
    ),
    *("preco_unitario", "quantidade", "id_cliente", "uf_cliente", "regiao_cliente"),
)
LINES = [
    (
        1,
        2024,
        1,
        15,
        "10:00:00",
        "web",
        "Notebook",
        "Eletrônicos",
        3000.0,
        1,
        10,
        "São Paulo",
        "Sudeste",
    ),
    (
        1,
        2024,
        1,
        15,
        "10:00:00",
        "web",
        "Notebook",
        None,
        3000.0,
        2,
        10,
        "São Paulo",
        "Sudeste",
    ),
    (
        2,
        2024,
        1,
        1,
        "00:00:00",
        "loja",
        "Geladeira",
        None,
        2500.5,
        1,
        11,
        "Pará",
        "Norte",
    ),
    (
        3,
        2024,
        1,
        31,
        "23:59:59",
        "loja",
        "Tablet",
        "Outros",
        800.0,
        3,
        12,
        "SP",
        "Sudeste",
    ),
    (
        4,
        2023,
        2,
        29,
        "25:61:00",
        "web",
        "Drone",
        None,
        500.0,
        1,
        13,
        "sao paulo",
        "Sudeste",
    ),
    (5, 2024, 1, None, "08:30:00", "app", "Cafeteira", "", 200.0, 2, 14, None, "Sul"),
    (
        6,
        2024,
        None,
        7,
        "9:05:03",
        "app",
        "Cafeteira",
        None,
        200.0,
        1,
        14,
        "Paraná",
        "Sul",
    ),
    (
        None,
        2024,
        1,
        15,
        None,
        "tel",
        "Frigobar",
        None,
        900.0,
        1,
        None,
        "Bahia",
        "Nordeste",
    ),
    (
        7,
        2023,
        12,
        17,
        "12:00:00",
        "loja",
        "Batedeira",
        None,
        None,
        4,
        15,
        "Goiás",
        "Centro-Oeste",
    ),
    (
        8,
        2023,
        12,
        16,
        "12:00:00",
        "loja",
        "Batedeira",
        None,
        150.0,
        3_000_000_000,
        15,
        "Goiás",
        "Centro-Oeste",
    ),
]
SALES = [sale(**dict(zip(COLUMNS, line))) for line in LINES]


@pytest.fixture(scope="module")
def silver(spark):
    return make_silver_df(spark, *SALES)


def test_top_products(silver):
    assert collect_rows(
        sales.top_products(compute_daily_kpis(silver), TODAY), ordered=True
    ) == [
        ("Notebook", "Eletrônicos", 9000.0, 3, 2),
        ("Geladeira", "Eletrodomésticos", 2500.5, 1, 1),
        ("Tablet", "Outros", 2400.0, 3, 1),
        ("Frigobar", "Eletrodomésticos", 900.0, 1, 0),
        ("Cafeteira", "", 400.0, 2, 1),
        ("Cafeteira", "Eletrodomésticos", 200.0, 1, 1),
    ]


def test_revenue_by_region(silver):
    assert collect_rows(
        sales.revenue_by_region(silver, Period(date(2024, 1, 1), date(2024, 1, 31))),
        ordered=True,
    ) == [
        (date(2024, 1, 1), "Norte", 2500.5, 1),
        (date(2024, 1, 1), "Sul", 400.0, 1),
        (date(2024, 1, 15), "Sudeste", 9000.0, 1),
        (date(2024, 1, 15), "Nordeste", 900.0, 0),
        (date(2024, 1, 31), "Sudeste", 2400.0, 1),
    ]


def test_ticket_by_channel(silver):
    expected = [
        ("web", 9000.0, 1),
        ("loja", 1633.5, 3),
        ("app", 300.0, 2),
        ("tel", None, 0),
    ]
    assert (
        collect_rows(sales.ticket_by_channel(silver, TODAY), ordered=True) == expected
    )


def test_customers_by_state(silver):
    expected = [(None, 2), ("GO", 1), ("PA", 1), ("PR", 1), ("SP", 1)]
    assert (
        collect_rows(
            customers.count_by_state(build_customer_table(silver)), ordered=True
        )
        == expected
    )


def test_quality_checks(spark, silver):
    assert collect_rows(checks.freshness(silver, TODAY)) == [(3,)]
    assert collect_rows(checks.null_categories(silver)) == [("Drone", 1)]
    assert collect_rows(checks.invalid_states(silver)) == [(None, 3)]
    layers = {"bronze": make_bronze_df(spark, *SALES), "silver": silver}
    assert collect_rows(checks.count_layer_rows(layers)) == [
        ("bronze", 10),
        ("silver", 10),
    ]
