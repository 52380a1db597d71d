"""Skew-aware joins and group aggregates that stay parallel when one key has a large share of the rows.

The `HOT_KEYS` most frequent keys are handled separately, using a broadcast limited to that many rows.
Every other key then has less than 1/`HOT_KEYS` of the rows and is safe to shuffle to a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bateia.session import checkpoint

HOT_KEYS = 2_000
MIN_HOT_ROWS = 10_000
MAX_BROADCAST_ROWS = 500_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a stored table, this is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    *,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Add group aggregates to each row, like a window over `keys` but without shuffling a hot key to one task.

    Hot keys get their values from a broadcast aggregate, and their rows are salted across tasks.
    `rows` is read twice and should be deduplicated, because the salt is a hash of the row.
    """
    hot_aggs = (
        rows.groupBy(*keys)
        .agg(
            F.count("*").alias("_rows"),
            F.struct(*(v.alias(name) for name, v in aggs.items())).alias("_hot"),
        )
        .filter(F.col("_rows") >= min_hot_rows)
        .orderBy(F.desc("_rows"), *keys)
        .limit(HOT_KEYS)
        .drop("_rows")
    )
    is_hot = F.col("_hot").isNotNull()
    salt = F.when(is_hot, F.pmod(F.xxhash64(*rows.columns), F.lit(HOT_KEYS))).otherwise(
        0
    )
    window = Window.partitionBy(*keys, "_salt")
    return (
        join_null_safe(rows, F.broadcast(hot_aggs), keys, "left")
        .withColumn("_salt", salt)
        .withColumns(
            {
                name: F.when(is_hot, F.col("_hot")[name]).otherwise(v.over(window))
                for name, v in aggs.items()
            }
        )
        .drop("_hot", "_salt")
    )


def join_per_key(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    weight: Column,
    *,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join `rows` with `per_key`, a narrow table that has one row per join key.

    `per_key` is counted and broadcast if it is small. Otherwise only the keys with the highest `weight` (a measure
    of how many of `rows` they match) are broadcast, and the remaining keys use a sort-merge join.
    """
    per_key = checkpoint(per_key)
    if per_key.count() <= max_broadcast_rows:
        return rows.join(F.broadcast(per_key), list(keys))
    hot_keys = F.broadcast(
        per_key.orderBy(weight.desc(), *keys).limit(min(HOT_KEYS, max_broadcast_rows))
    )
    cold_rows = rows.join(hot_keys.select(*keys), list(keys), "left_anti")
    return rows.join(hot_keys, list(keys)).unionByName(
        cold_rows.join(per_key.hint("merge"), list(keys))
    )


def look_up(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    value: str,
    weight: Column,
    *,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join `value` from a stored or cached table that has one row per `key`. Unmatched rows get null.

    As in `join_per_key`, a small table is broadcast in full; otherwise only the keys with the highest `weight` are.
    Rows with those keys or a null key are then salted for the shuffle, so `rows` is read only once.
    """
    if per_key.count() <= max_broadcast_rows:
        return rows.join(F.broadcast(per_key.select(key, value)), key, "left")
    hot_keys = per_key.orderBy(weight.desc(), key).limit(
        min(HOT_KEYS, max_broadcast_rows)
    )
    is_hot_or_null = F.col("_hot").isNotNull() | F.col(key).isNull()
    return (
        rows.join(
            F.broadcast(hot_keys.select(key, F.struct(value).alias("_hot"))),
            key,
            "left",
        )
        .withColumn(
            "_salt",
            F.when(is_hot_or_null, F.xxhash64(*rows.columns)).otherwise(
                F.xxhash64(key)
            ),
        )
        .join(
            per_key.select(key, F.xxhash64(key).alias("_salt"), value).hint("merge"),
            [key, "_salt"],
            "left",
        )
        .withColumn(value, F.coalesce(F.col("_hot")[value], value))
        .drop("_hot", "_salt")
    )


def look_up_sparse(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    value: str,
    weight: Column,
    *,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Perform a `look_up` where most `rows` have no match, keeping those rows out of the shuffle.

    If the table is too large to broadcast, a bitmap of its hashed keys is broadcast instead, packed 64 bits per row.
    Only rows whose bit is set are then looked up, so the result is still exact. In that case `rows` is read twice.
    """
    if per_key.count() <= max_broadcast_rows:
        return rows.join(F.broadcast(per_key.select(key, value)), key, "left")
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(max(max_broadcast_rows, 1)))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = per_key.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    with_bitmap = rows.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    may_match = F.col(key).isNotNull() & (
        F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    )
    candidates, unmatched = (
        with_bitmap.filter(cond).drop("_word", "_bits")
        for cond in (may_match, ~may_match)
    )
    joined = look_up(
        candidates, per_key, key, value, weight, max_broadcast_rows=max_broadcast_rows
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
