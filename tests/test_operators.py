"""Compare the distributed operators with brute-force results, lowering thresholds to exercise large-data code paths."""

import random
import re
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from bateia.operators import sizing, skew
from bateia.operators.components import connected_components, link_by_shared_values
from bateia.operators.cooccurrence import shared_baskets, build_baskets_with_size
from bateia.operators.ranking import exact_median, running_totals
from bateia.operators.subtotals import (
    count_distinct_by_grouping_sets,
    cube_grouping_sets,
)
from bateia.session import session_settings
from tests.support import make_df, get_physical_plan, collect_rows


@pytest.fixture
def as_if_large(spark):
    """Disable AQE partition coalescing and automatic broadcast joins so small test data is planned like large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield spark


def largest_task_share(df):
    counts = [count for _, count in collect_rows(df.groupBy("task").count())]
    return max(counts) / sum(counts)


def test_group_aggregates_distribute_hot_keys_across_tasks(as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEYS", 50)
    rows = [
        (None if number % 2 else "hot" if number % 4 else f"k{number % 400}", number)
        for number in range(4000)
    ]
    aggregates = {"least": F.min("number"), "size": F.count("*")}
    result_df = skew.with_group_aggregates(
        make_df(as_if_large, "key string, number int", rows),
        ["key"],
        aggregates,
        min_hot_rows=5,
    )

    groups = defaultdict(list)
    for key, number in rows:
        groups[key].append(number)
    assert set(collect_rows(result_df)) == {
        (key, number, groups[key][0], len(groups[key])) for key, number in rows
    }
    assert (
        largest_task_share(result_df.withColumn("task", F.spark_partition_id())) < 0.25
    )


@pytest.mark.parametrize(
    "max_broadcast_rows", [3, 1000], ids=["hot keys only", "all broadcast"]
)
def test_join_per_key_matches_inner_join(as_if_large, max_broadcast_rows):
    df = make_df(
        as_if_large,
        "key int, number int",
        [(n % 40 if n % 2 else 0, n) for n in range(400)] + [(None, 1)],
    )
    key_counts_df = df.filter("key != 5").groupBy("key").count()
    joined_df = skew.join_per_key(
        df,
        key_counts_df,
        ["key"],
        F.col("count"),
        max_broadcast_rows=max_broadcast_rows,
    )
    assert collect_rows(joined_df) == collect_rows(df.join(key_counts_df, "key"))


@pytest.mark.parametrize("keys", [[], ["key"]], ids=["whole table", "per group"])
def test_running_totals_across_range_partitions(as_if_large, keys):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 5 + ["cold", None]), position, rng.randrange(-5, 9))
        for position in range(500)
    ]
    df = make_df(as_if_large, "key string, place int, amount bigint", rows)
    result_df = running_totals(df, keys, [F.desc("place")], {"total": F.col("amount")})

    groups = defaultdict(list)
    for row in reversed(rows):
        groups[row[0] if keys else None].append(row)
    expected = set()
    for group in groups.values():
        totals = list(accumulate(row[2] for row in group))
        expected |= {(*row, total, totals[-1]) for row, total in zip(group, totals)}
    assert set(collect_rows(result_df)) == expected


def test_exact_median(as_if_large):
    rng = random.Random(2)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "same": [3.0] * 4,
        "tied": [1.0, 1.0, 5.0, 5.0],
        "odd": [9.0, 1.0, 1.0],
    }
    groups["hot"] = [rng.random() for _ in range(600)]
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    medians_df = exact_median(
        make_df(as_if_large, "key string, value double", rows), ["key"], "value"
    )
    assert set(collect_rows(medians_df)) == {
        (key, statistics.median(values), len(values)) for key, values in groups.items()
    }


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return {node: root for node, root in labels.items() if node != root}


@pytest.mark.parametrize(
    "min_hot_edges", [100, 10_000], ids=["hot node", "no hot node"]
)
def test_connected_components_on_path_star_and_random_graphs(spark, min_hot_edges):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1150), 150)
    edges = [(node, node + 1) for node in range(-40, 40)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2999, leaf) for leaf in range(2000, 2100)] + [
        (5000, 5000),
        (0, 1),
        (1, 0),
    ]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), min_hot_edges=min_hot_edges
    )
    assert dict(collect_rows(components_df)) == reference_connected_components(edges)


def test_no_links_without_shared_values(spark):
    assert link_by_shared_values(
        make_df(spark, "id bigint, name string", [(1, "a"), (2, "b")]), "id", ["name"]
    ).isEmpty()


@pytest.mark.parametrize(("at_least", "block_size"), [(3, 100), (3, 4), (1, 4), (2, 1)])
def test_shared_basket_counts_are_exact_for_any_basket_size(
    spark, at_least, block_size
):
    rng = random.Random(4)
    baskets = [
        rng.sample(range(30), rng.choice([1, 2, 3, 4, 5, 12])) for _ in range(60)
    ]
    baskets += [list(range(40))] * 2 + [list(range(28, 45))] * 3
    rows = [(sale_id, item) for sale_id, items in enumerate(baskets) for item in items]
    df = make_df(
        spark,
        "sale bigint, product bigint",
        rows + rows[:50] + [(None, 1), (None, 2), (1, None)],
    )

    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    result_df = shared_baskets(
        build_baskets_with_size(df, "sale", "product"), at_least, block_size=block_size
    )
    assert collect_rows(result_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= at_least
    )


def test_large_basket_is_not_expanded_into_all_pairs(spark):
    large_basket_df = spark.range(200_000).select(
        F.lit(0).cast("bigint").alias("sale"), F.col("id").alias("product")
    )
    small_baskets_df = make_df(
        spark,
        "sale bigint, product bigint",
        [(1, 5), (1, 6), (2, 5), (2, 6), (3, 7), (3, 8)],
    )
    assert collect_rows(
        shared_baskets(
            build_baskets_with_size(
                large_basket_df.union(small_baskets_df), "sale", "product"
            ),
            3,
        )
    ) == [(5, 6, 3)]


def test_distinct_subtotals_match_builtin_cube(as_if_large):
    rng = random.Random(5)
    rows = [
        (*rng.choices(["x", "y", None], k=3), rng.choice([None, *range(25)]))
        for _ in range(400)
    ]
    df = make_df(as_if_large, "a string, b string, c string, id int", rows)
    result_df = count_distinct_by_grouping_sets(
        df, cube_grouping_sets("abc"), "id", "ids", {"lines": F.count("*")}
    )
    expected_df = df.cube(*"abc").agg(
        F.grouping_id().alias("rolled_up"), F.count("*"), F.count_distinct("id")
    )
    assert collect_rows(result_df) == collect_rows(
        expected_df.select("rolled_up", *"abc", *expected_df.columns[-2:])
    )


def test_cube_uses_three_sorts_and_sizes_partitions_by_row_count(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    num_tasks = as_if_large.sparkContext.defaultParallelism + 9
    df = as_if_large.range(10 * num_tasks).selectExpr(
        "id % 7 AS id", "id % 2 AS a", "id % 3 AS b", "id % 5 AS c"
    )
    result_df = count_distinct_by_grouping_sets(
        df, cube_grouping_sets("abc"), "id", "ids"
    )
    plan = get_physical_plan(result_df)
    assert len(re.findall(r"\bSort \[", plan)) == 3
    assert (
        re.findall(r"Exchange hashpartitioning\(id#.*, (\d+)\)", plan)
        == [str(num_tasks)] * 2
    )
    expected_df = df.cube(*"abc").agg(
        F.grouping_id().alias("rolled_up"), F.count_distinct("id").alias("ids")
    )
    assert collect_rows(result_df) == collect_rows(
        expected_df.select(result_df.columns)
    )
