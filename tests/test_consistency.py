"""Tests for cross-row consistency rules, with hand-computed expected results."""

from datetime import date

from bateia.jobs import marts
from bateia.jobs.marts import check_consistency
from bateia.operators import sizing
from bateia.quality.consistency import profile_dependencies
from tests.support import get_physical_plan, collect_rows, sale, make_silver_df


def test_ignores_nulls_counts_empty_strings_and_breaks_ties_lexicographically(
    spark, lake
):
    silver_df = make_silver_df(
        spark,
        sale(id_venda=-1, id_cliente=9, canal_venda="Site"),
        sale(id_venda=-1, id_cliente=10, canal_venda=""),
        sale(date(2024, 1, 2), id_venda=-1, id_cliente=None, canal_venda="site"),
        sale(id_venda=2, ano=24),
        sale(id_venda=2),
        sale(id_venda=None, uf_cliente=None, regiao_cliente="Sul"),
    )
    assert list(check_consistency(silver_df, lake.conflicts).values()) == [
        (2, 1),
        (2, 1),
        (2, 1),
        (1, 0),
    ]
    assert collect_rows(lake.conflicts.read()) == [
        ("id_venda", "canal_venda", "-1", 3, 3, "", 2),
        ("id_venda", "data", "-1", 3, 2, "2024-01-15", 1),
        ("id_venda", "id_cliente", "-1", 2, 2, "10", 1),
    ]


def test_rule_with_no_applicable_rows_reports_zero_keys(spark, lake):
    rule = ("id_produto", "produto")
    assert check_consistency(
        make_silver_df(spark, sale(produto=None)), lake.conflicts, [rule, rule]
    ) == {rule: (0, 0)}
    assert lake.conflicts.read().isEmpty()


def test_all_rules_share_single_scan_without_window_functions(spark, odd_tables):
    bronze_df = spark.read.parquet(f"{odd_tables}/vendas_bronze.parquet")
    plan = get_physical_plan(
        profile_dependencies(
            bronze_df, [("id_venda", "ano"), ("id_produto", "produto")]
        )
    )
    assert plan.count("FileScan") == 1 and "Window" not in plan


def test_aggregation_shuffle_partitions_scale_with_row_count(spark, lake, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    plans, original_cached = [], marts.cached
    monkeypatch.setattr(
        marts,
        "cached",
        lambda keys_df: plans.append(get_physical_plan(keys_df))
        or original_cached(keys_df),
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    num_sales = spark.sparkContext.defaultParallelism + 9
    df = spark.range(5 * num_sales).selectExpr(
        "id DIV 5 AS sale", "id AS line", "1 AS shop"
    )
    report = check_consistency(df, lake.conflicts, [("sale", "line"), ("sale", "shop")])
    assert list(report.values()) == [(num_sales, num_sales), (num_sales, 0)]
    assert plans[0].count(f", {num_sales}), ENSURE_REQUIREMENTS") == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
