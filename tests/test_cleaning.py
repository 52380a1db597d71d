"""Tests for the data cleaning rules, using hand-written inputs."""

import logging
import unicodedata
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from bateia.functions.dates import (
    date_from_parts,
    parse_time,
    to_sale_timestamp,
    from_utc_ntz,
    to_utc_ntz,
)
from bateia.functions.money import divide_money, revenue, sum_money
from bateia.functions.text import fingerprint, fold
from bateia.operators import lookups
from bateia.operators.periods import Period
from bateia.operators.schema import SchemaDriftError, enforce_schema
from bateia.plans.lookups import PRODUCT_CATEGORIES, STATE_CODES, Lookups
from bateia.plans.silver import (
    filter_bronze_by_sale_date,
    detect_source_drift,
    to_silver,
)
from bateia.schemas import SILVER_SCHEMA, SOURCE_SCHEMA
from bateia.session import session_settings
from tests.support import (
    make_bronze_df,
    make_df,
    get_physical_plan,
    collect_rows,
    sale,
    make_silver_df,
)

DATE_PARTS_SCHEMA = "ano bigint, mes bigint, dia bigint"
DATE_PART_VALUES = [
    None,
    -1,
    0,
    1,
    2,
    12,
    13,
    28,
    29,
    31,
    32,
    999,
    1000,
    2023,
    2024,
    9999,
    10_000,
    2**33,
]


def expected_date(parts, strict=False):
    non_null = [part for part in parts if part is not None]
    if (
        not non_null
        or (strict and len(non_null) < 3)
        or not 1000 <= non_null[0] <= 9999
    ):
        return None
    try:
        return date(*(non_null + [1, 1])[:3])
    except (ValueError, OverflowError):
        return None


@pytest.fixture(params=["true", "false"], ids=["ansi", "not ansi"])
def any_session(spark, request):
    settings = {
        "spark.sql.ansi.enabled": request.param,
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    with session_settings(spark, settings):
        yield spark


@pytest.mark.parametrize("strict", [False, True])
def test_date_from_parts_handles_all_combinations(any_session, strict):
    combinations = list(product(DATE_PART_VALUES, repeat=3))
    date_col = date_from_parts(F.col("ano"), F.col("mes"), F.col("dia"), strict=strict)
    result_df = (
        make_df(any_session, DATE_PARTS_SCHEMA, combinations)
        .repartition(2)
        .withColumn("data", date_col)
    )
    assert set(collect_rows(result_df)) == {
        (*parts, expected_date(parts, strict)) for parts in combinations
    }


@pytest.mark.parametrize(
    "period",
    [
        Period(date(2024, 2, 29), date(2024, 2, 29)),
        Period(date(2024, 2, 1), date(2024, 2, 1)),
        Period(date(2024, 1, 2), date(2024, 12, 1)),
        Period(date(2023, 12, 31), date(2024, 1, 1)),
        Period(date(2024, 1, 1)),
    ],
    ids=str,
)
def test_date_filter_pushdown_returns_all_rows_in_period(spark, period):
    combinations = list(product(DATE_PART_VALUES, repeat=3))
    dates = {parts: expected_date(parts) for parts in combinations}
    expected = {
        parts
        for parts, day in dates.items()
        if day and period.start <= day <= (period.end or date.max)
    }
    assert (
        set(
            collect_rows(
                filter_bronze_by_sale_date(
                    make_df(spark, DATE_PARTS_SCHEMA, combinations), period
                )
            )
        )
        == expected
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period(date(2024, 2, 1), date(2024, 1, 1))


def test_parse_time_requires_exact_format_and_uses_utc_epoch_date(any_session):
    valid = {
        "00:00:00": datetime(1970, 1, 1),
        "23:59:59": datetime(1970, 1, 1, 23, 59, 59),
    }
    invalid = [
        "24:00:00",
        "9:05:03",
        "14:05",
        "10:60:00",
        "10:00:60",
        "10:00:00 ",
        "10:00:00\n",
        "１０:00:00",
        "",
        None,
    ]
    df = make_df(any_session, "text string", [(text,) for text in [*valid, *invalid]])
    assert dict(collect_rows(df.withColumn("time", parse_time(F.col("text"))))) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_timestamps_are_independent_of_session_time_zone(any_session):
    # This local time does not exist in São Paulo: it falls in the daylight saving time gap.
    timestamp = datetime(2018, 11, 4, 0, 30)
    df = make_df(
        any_session,
        "day date, time string, clock timestamp_ntz",
        [(timestamp.date(), "00:30:00", timestamp)],
    )
    sold_at = to_sale_timestamp(F.col("day"), parse_time(F.col("time")))
    result_df = df.select(
        to_utc_ntz(sold_at).alias("clock"),
        (sold_at == from_utc_ntz(F.col("clock"))).alias("same"),
    )
    assert collect_rows(result_df) == [(timestamp, True)]


def test_silver_cleans_values_without_dropping_rows(any_session):
    silver_df = make_silver_df(
        any_session,
        sale(id_venda=1, categoria_produto=None),
        sale(id_venda=2, categoria_produto="", uf_cliente="SP"),
        sale(
            id_venda=3,
            categoria_produto=None,
            produto="notebook",
            uf_cliente="sao paulo",
        ),
        sale(
            id_venda=4,
            categoria_produto="Outros",
            quantidade=2**31,
            idade_cliente=-(2**31),
            avaliacao=2**40,
        ),
    )
    assert silver_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SILVER_SCHEMA
    ]
    columns = [
        "id_venda",
        "categoria_produto",
        "uf_cliente",
        "quantidade",
        "idade_cliente",
        "avaliacao",
    ]
    assert collect_rows(silver_df, *columns) == [
        (1, "Eletrônicos", "SP", 1, 30, 5),
        (2, "", None, 1, 30, 5),
        (3, None, None, 1, 30, 5),
        (4, "Outros", "SP", None, -(2**31), None),
    ]


def test_to_silver_accepts_source_column_names(spark):
    source_df = (
        make_bronze_df(spark, sale()).drop("recebido_em").toDF(*SOURCE_SCHEMA.names)
    )
    assert not detect_source_drift(source_df)
    assert collect_rows(to_silver(source_df, Lookups(), strict=True)) == collect_rows(
        make_silver_df(spark, sale())
    )


def test_schema_drift_is_logged_and_raises_only_in_strict_mode(spark, caplog):
    drifted_columns = {"cupom": F.lit("DEZ"), "quantidade": F.lit(" 02")}
    drifted_df = (
        make_bronze_df(spark, sale()).drop("avaliacao").withColumns(drifted_columns)
    )
    drift = detect_source_drift(drifted_df)
    assert (drift.added, drift.missing) == (("cupom",), ("avaliacao",))
    assert drift.retyped == {"quantidade": ("bigint", "string")}
    with caplog.at_level(logging.WARNING):
        assert collect_rows(
            to_silver(drifted_df, Lookups()), "quantidade", "avaliacao"
        ) == [(2, None)]
    assert (
        "added: cupom; missing: avaliacao; retyped: quantidade (bigint to string)"
        in caplog.text
    )
    with pytest.raises(SchemaDriftError, match="cupom"):
        to_silver(drifted_df, Lookups(), strict=True)


def test_enforce_schema_returns_null_for_invalid_or_lossy_casts(any_session):
    target_schema = make_df(
        any_session, "whole int, price double, part int, nested bigint", []
    ).schema
    df = make_df(
        any_session,
        "whole string, price string, part double, nested array<int>",
        [
            (" +007 ", "-.5", 2.0, [1]),
            ("1.5", "1e3", 1.5, None),
            ("2147483648", "NaN", 3e10, None),
            ("1\n", "5d", None, []),
        ],
    )
    assert collect_rows(enforce_schema(df, target_schema)) == [
        (7, -0.5, 2, None),
        *[(None,) * 4] * 3,
    ]


def test_rejects_column_names_differing_only_in_case_or_accents(spark):
    with pytest.raises(SchemaDriftError, match="only in case or accents"):
        to_silver(make_bronze_df(spark, sale()).withColumn("Mês", F.lit(1)), Lookups())


def test_built_in_lookups_are_complete():
    assert len(set(STATE_CODES.values())) == 27
    assert len(PRODUCT_CATEGORIES) == 30


@pytest.mark.parametrize("kind", ["dictionary", "small table", "large table"])
def test_all_lookup_strategies_return_same_rows(spark, monkeypatch, kind):
    lookup = {"a": "1", "b": "2"}
    if kind != "dictionary":
        lookup = make_df(
            spark,
            "name string, code string",
            [("a", "9"), *lookup.items(), (None, "0")],
        )
    if kind == "large table":
        monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    df = make_df(spark, "value string", [("a",), ("a",), ("A",), (None,)]).repartition(
        2
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        translated_df = lookups.translate(df, "value", lookup)
        assert ("Broadcast" in get_physical_plan(translated_df)) == (
            kind == "small table"
        )
        assert collect_rows(translated_df) == [("1",), ("1",), (None,), (None,)]
    assert collect_rows(
        lookups.translate(df, "value", lookup, keep_unmatched=True)
    ) == [("1",), ("1",), ("A",), (None,)]


def test_revenue_is_exact_regardless_of_partitioning(spark):
    sales_df = spark.range(30_000).select(
        F.lit(3).alias("quantidade"), (F.col("id") % 7 / 10).alias("preco_unitario")
    )
    expected = sum(3 * (i % 7) for i in range(30_000)) / 10
    assert {
        sales_df.repartition(num_partitions).agg(revenue()).first()[0]
        for num_partitions in (1, 3, 7)
    } == {expected}


def test_sum_money_preserves_fractional_cents(spark):
    assert make_df(spark, "amount double", [(0.004,)] * 1000).agg(
        sum_money("amount")
    ).first()[0] == pytest.approx(4)


def test_divide_money_rounds_half_away_from_zero(spark):
    cases = {
        (2.01, 2): 1.01,
        (-2.01, 2): -1.01,
        (10.0, 3): 3.33,
        (5.0, 0): None,
        (None, 1): None,
    }
    df = make_df(spark, "amount double, count bigint", cases)
    assert {
        row[:2]: row[2]
        for row in collect_rows(
            df.withColumn("each", divide_money(df.amount, df["count"]))
        )
    } == cases


def test_fold_normalizes_case_accents_and_surrounding_spaces(spark):
    spellings = [
        "São Paulo",
        " SÃO PAULO ",
        "sao paulo",
        unicodedata.normalize("NFD", "São Paulo"),
    ]
    assert set(
        collect_rows(make_df(spark, "text string", zip(spellings)).select(fold("text")))
    ) == {("sao paulo",)}


def test_fingerprint_distinguishes_values_with_same_concatenation(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("null", None),
    ]
    assert make_df(spark, "x string, y string", rows * 2).select(
        fingerprint("x", "y")
    ).distinct().count() == len(rows)
