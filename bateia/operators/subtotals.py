"""Exact distinct counts over grouping sets, without replicating the rows for each set."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bateia.operators.sizing import estimate_task_count

_NUM_SALTS = 256


def cube_grouping_sets(dimensions: Sequence[str]) -> list[tuple[str, ...]]:
    """Return the grouping sets of a cube, from all dimensions down to the grand total."""
    return [
        subset
        for size in range(len(dimensions), -1, -1)
        for subset in combinations(dimensions, size)
    ]


def count_distinct_by_grouping_sets(
    df: DataFrame,
    grouping_sets: Sequence[Sequence[str]],
    column: str,
    output_column: str,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count the distinct non-null values of `column` per group in each grouping set, as `output_column`.

    The first grouping set must contain all dimensions, and `rolled_up` is a row's `grouping_id` over them.
    `measures` are extra aggregates, which must be additive across groups.

    Spark's native grouping sets would shuffle every row once per set. Instead, rows are pre-aggregated by value,
    finest-grain group and salt, which also mitigates skew. The first occurrence of each value in each group is then
    flagged, and the flags are summed. `df` is counted eagerly to bound the partition size in both steps.
    """
    dimensions, measures = list(grouping_sets[0]), measures or {}
    common_dims = [
        dim for dim in dimensions if all(dim in grouping for grouping in grouping_sets)
    ]
    is_not_null = F.col(column).isNotNull()
    first_flags = {}
    for chain in _build_rollup_chains(grouping_sets):
        sort_order = list(
            dict.fromkeys(
                dim for grouping in (*reversed(chain), dimensions) for dim in grouping
            )
        )
        for grouping in chain:
            group_dims, rolled_up_dims = (
                sort_order[: len(grouping)],
                sort_order[len(grouping) :],
            )
            gid = sum(2 ** dimensions[::-1].index(dim) for dim in rolled_up_dims)
            window = Window.partitionBy(column, *group_dims).orderBy(
                *rolled_up_dims, "_salt"
            )
            first_flags[gid] = is_not_null & (F.row_number().over(window) == 1)

    def build_sum_exprs() -> list[Column]:
        return [
            F.sum(name).alias(name)
            for name in (*measures, *(f"_first_{gid}" for gid in first_flags))
        ]

    num_partitions = estimate_task_count(df)
    pre_agg_keys = [column, *dimensions, "_salt"]
    finest_grain = (
        df.withColumn("_salt", F.spark_partition_id() % _NUM_SALTS)
        .repartition(num_partitions, *pre_agg_keys)
        .groupBy(*pre_agg_keys)
        .agg(F.count("*"), *(expr.alias(name) for name, expr in measures.items()))
        .repartition(num_partitions, column, *common_dims)
        .withColumns(
            {
                f"_first_{gid}": is_first.cast("int")
                for gid, is_first in first_flags.items()
            }
        )
        .groupBy(*dimensions)
        .agg(*build_sum_exprs())
    )
    rolled_up = F.grouping_id().cast("int").alias("rolled_up")
    subtotals = finest_grain.groupingSets(grouping_sets, *dimensions).agg(
        rolled_up, *build_sum_exprs()
    )
    distinct_count = F.coalesce(
        *(
            F.when(F.col("rolled_up") == gid, F.col(f"_first_{gid}"))
            for gid in first_flags
        )
    )
    return subtotals.select(
        "rolled_up", *dimensions, *measures, distinct_count.alias(output_column)
    )


def _build_rollup_chains(
    grouping_sets: Sequence[Sequence[str]],
) -> list[list[Sequence[str]]]:
    """Arrange grouping sets into chains where each is a subset of the previous one, so a chain needs only one sort.

    The first (finest) set fits any chain. It is added to the last one, since Spark evaluates its window last.
    """
    chains = []
    for grouping in sorted(grouping_sets[1:], key=len, reverse=True):
        if chain := next(
            (chain for chain in chains if set(grouping) <= set(chain[-1])), None
        ):
            chain.append(grouping)
        else:
            chains.append([grouping])
    *other_chains, last_chain = chains or [[]]
    return [*other_chains, [grouping_sets[0], *last_chain]]
