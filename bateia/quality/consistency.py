"""Functional dependency checks: rows with the same key must have the same value in a dependent column.

A sale ID reused by two sales merges them into one inflated order, and a state mapped to two regions splits its
revenue. Row-level validation cannot detect either problem.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.functions.text import quoted

# (key column, dependent column) pairs, where the key should determine the dependent value.
SILVER_DEPENDENCIES = (
    ("id_venda", "data"),
    ("id_venda", "id_cliente"),
    ("id_venda", "canal_venda"),
    ("uf_cliente", "regiao_cliente"),
)
_RULE_COLUMNS = ("key_column", "value_column")


def profile_dependencies(
    df: DataFrame, rules: Sequence[tuple[str, str]] = SILVER_DEPENDENCIES
) -> DataFrame:
    """Compute `line_count`, `distinct_values`, `usual_value` (the mode) and `other_rows` per rule and `key_value`.

    Each rule ignores rows with a null in either column. Keys and values are compared as exact strings, and ties for
    the mode resolve to the smallest value. All rules share one scan. Both steps use partial aggregation, so a skewed
    key or value (such as one in a third of the rows) is reduced before the shuffle.
    """
    rules = list(dict.fromkeys(map(tuple, rules)))
    if not rules:
        raise ValueError("There is no rule to check")
    string_pairs = (
        F.array(*(F.col(quoted(name)).cast("string") for name in rule))
        for rule in rules
    )
    pairs_df = df.select(F.posexplode(F.array(*string_pairs)).alias("rule", "pair"))
    pairs_df = pairs_df.select(
        "rule", F.get("pair", 0).alias("key_value"), F.get("pair", 1).alias("value")
    ).dropna()
    counts_df = pairs_df.groupBy("rule", "key_value", "value").agg(
        F.count("*").alias("lines")
    )
    profile_df = counts_df.groupBy("rule", "key_value").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("distinct_values"),
        F.min(F.struct(-F.col("lines"), "value"))["value"].alias("usual_value"),
        (F.sum("lines") - F.max("lines")).alias("other_rows"),
    )
    labels = (
        F.get(F.lit(list(columns)), "rule").alias(name)
        for name, columns in zip(_RULE_COLUMNS, zip(*rules))
    )
    return profile_df.select(*labels, *profile_df.columns[1:])


def conflicts(profile_df: DataFrame) -> DataFrame:
    """Filter the output of `profile_dependencies` to keys with more than one distinct value."""
    return profile_df.filter(F.col("distinct_values") > 1)


def summarise_violations(profile_df: DataFrame) -> DataFrame:
    """Count `keys_tested` and `keys_broken` for each rule that had rows to test."""
    violations = F.count_if(F.col("distinct_values") > 1)
    return profile_df.groupBy(*_RULE_COLUMNS).agg(
        F.count("*").alias("keys_tested"), violations.alias("keys_broken")
    )
