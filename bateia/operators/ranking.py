"""Ranks, running totals and medians that never sort a whole table or group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bateia.operators.skew import join_null_safe
from bateia.session import checkpoint


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first `k` rows sorted by `order_by`. Each task keeps only its local top `k`."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `k` rows per group sorted by `order_by`, numbered from 1 in `rank_column`.

    Spark also applies the limit before the shuffle, so a hot group shuffles only `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add running sums ordered by `order_by` within each group of `keys`, or globally if `keys` is empty.

    `totals` maps names to non-null expressions. Each entry adds `name`, the sum up to and including the
    current row, and `name_overall`, the group total. Summing the constant 1 gives a rank.

    Rows are range-partitioned evenly. Each partition computes a local running sum, offset by the total
    of the preceding partitions. Only those totals, one row per partition, are processed in a single task.
    """
    partitioned = checkpoint(
        df.withColumns(dict(totals))
        .repartitionByRange(*keys, *order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*keys)
    offset_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(F.sum(name).alias(name) for name in totals))
        .select(
            *keys,
            "_range",
            *(
                F.coalesce(F.sum(name).over(offset_window), F.lit(0)).alias(
                    f"_before_{name}"
                )
                for name in totals
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_overall")
                for name in totals
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_null_safe(partitioned, offsets, [*keys, "_range"])
        .withColumns(
            {
                name: F.col(f"_before_{name}") + F.sum(name).over(running_window)
                for name in totals
            }
        )
        .drop("_range", *(f"_before_{name}" for name in totals))
    )


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the exact `median` and `value_count` of the non-null values of `column` per group.

    For an even count, the median is the mean of the two middle values. Unlike Spark's `median`, this does not
    buffer a group's values in memory: it counts each distinct value and locates the median by cumulative count.
    """
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.count("*").alias("_count"))
    )
    totals = running_totals(counts, keys, [F.col(column)], {"_upto": F.col("_count")})
    running_count = F.col("_upto")
    total = F.col("_upto_overall")
    is_middle = (2 * running_count >= total) & (
        2 * (running_count - F.col("_count")) <= total
    )
    return (
        totals.filter(is_middle)
        .groupBy(*keys)
        .agg(F.avg(column).alias("median"), F.max(total).alias("value_count"))
    )
