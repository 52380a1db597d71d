"""Lookup operators that replace or fill values while preserving the row count."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.text import quoted
from bateia.operators.skew import estimate_size_bytes

# A dictionary, or a table whose first column is the key and whose second is the value.
Lookup = Mapping[str, str] | DataFrame

MAX_BROADCAST_BYTES = 8 * 1024**2


def look_up(df: DataFrame, key: str, lookup: Lookup, output_column: str) -> DataFrame:
    """Add `output_column` with the `lookup` value for an exact match on `key`, or null if there is no match.

    A dictionary becomes a map literal. A table uses a broadcast join if it is small and a shuffle join
    otherwise. Duplicate lookup keys resolve to the minimum value. Because Spark can then infer that the keys
    are unique, it eliminates the join from any query that does not use `output_column`.
    """
    if isinstance(lookup, Mapping):
        return df.withColumn(output_column, F.try_element_at(_map_literal(lookup), key))

    lookup = to_dataframe(df.sparkSession, lookup)
    can_broadcast = estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES
    entries = (
        (lookup.coalesce(1) if can_broadcast else lookup)
        .groupBy(F.col("key").alias("_lookup_key"))
        .agg(F.min("value").alias(output_column))
    )
    # A separate shuffle of the lookup lets adaptive execution split skewed partitions on the other side.
    entries = F.broadcast(entries) if can_broadcast else entries.hint("rebalance")
    return df.join(entries, F.col(key) == F.col("_lookup_key"), "left").drop(
        "_lookup_key"
    )


def to_dataframe(spark: SparkSession, lookup: Lookup) -> DataFrame:
    """Convert a lookup to a DataFrame with `key` and `value` columns."""
    if isinstance(lookup, Mapping):
        return spark.range(1, numPartitions=1).select(F.explode(_map_literal(lookup)))
    return lookup.select(*map(quoted, lookup.columns[:2])).toDF("key", "value")


def translate(
    df: DataFrame, column: str, lookup: Lookup, *, keep_unmatched: bool = False
) -> DataFrame:
    """Replace each value in `column` with its lookup value. Unmatched values become null unless `keep_unmatched`."""
    value = F.coalesce("_found", column) if keep_unmatched else F.col("_found")
    return (
        look_up(df, column, lookup, "_found").withColumn(column, value).drop("_found")
    )


def fill_missing(df: DataFrame, column: str, key: str, lookup: Lookup) -> DataFrame:
    """Fill nulls in `column` with the lookup value for `key`. Other values, including empty strings, are unchanged."""
    return (
        look_up(df, key, lookup, "_found")
        .withColumn(column, F.coalesce(column, "_found"))
        .drop("_found")
    )


def _map_literal(lookup: Mapping[str, str]) -> Column:
    keys, values = (
        F.lit(list(elements)).cast("array<string>")
        for elements in (lookup.keys(), lookup.values())
    )
    return F.map_from_arrays(keys, values)
