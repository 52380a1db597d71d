"""Exact item co-occurrence counts that avoid exploding oversized baskets into pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.operators.ranking import top_k_per_group
from bateia.operators.skew import with_group_aggregates
from bateia.session import checkpoint

BLOCK_SIZE = 128
_NUM_SALTS = 32


def build_baskets_with_size(
    df: DataFrame, basket_column: str, item_column: str
) -> DataFrame:
    """Return the distinct non-null (`basket`, `item`) pairs with the basket `size`, checkpointed for reuse."""
    basket_items = (
        df.select(
            F.col(basket_column).alias("basket"), F.col(item_column).alias("item")
        )
        .dropna()
        .distinct()
    )
    return checkpoint(
        with_group_aggregates(basket_items, ["basket"], {"size": F.count("*")})
    )


def shared_baskets(
    baskets: DataFrame, min_support: int, *, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs (`item` < `other`) that co-occur in at least `min_support` baskets, with the count as `shared`.

    `baskets` is the output of `build_baskets_with_size`.

    Pairs from small baskets are aggregated map-side and never shuffled individually. Baskets larger than
    `block_size` use prefix filtering (Chaudhuri et al., 2006): two items that share n baskets must share one
    that is not among the n - 1 largest of either. Each item's largest baskets are therefore deferred and only
    probed for candidate pairs found elsewhere, so a basket containing the whole catalogue generates no pairs.
    """
    small_baskets = baskets.filter(F.col("size").between(2, block_size))
    pairs = _generate_pairs(
        small_baskets.groupBy("basket").agg(F.collect_list("item").alias("items"))
    )
    large_baskets = baskets.filter(F.col("size") > block_size)
    if large_baskets.isEmpty():
        return _count(pairs).filter(F.col("shared") >= min_support)

    size_desc = [F.desc("size"), F.col("basket")]
    deferred = top_k_per_group(
        large_baskets, ["item"], size_desc, min_support - 1, "_rank"
    ).select("basket", "item")
    remaining = large_baskets.join(deferred, ["basket", "item"], "left_anti")
    candidates = checkpoint(
        _count(pairs.unionByName(_generate_pairs_by_block(remaining, block_size)))
    )
    return (
        candidates.unionByName(
            _count(_probe_deferred_baskets(candidates, deferred, large_baskets))
        )
        .groupBy("item", "other")
        .agg(F.sum("shared").alias("shared"))
        .filter(F.col("shared") >= min_support)
    )


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item", "other").agg(F.count("*").alias("shared"))


def _generate_pairs(blocks: DataFrame) -> DataFrame:
    pairs = blocks.select(F.explode("items").alias("item"), "items").select(
        "item", F.explode("items").alias("other")
    )
    return pairs.filter(F.col("item") < F.col("other"))


def _generate_pairs_by_block(baskets: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs in blocks of about `block_size` items, distributing the block pairs across tasks."""
    blocks = (
        baskets.withColumn("blocks", F.ceil(F.col("size") / block_size))
        .groupBy(
            "basket", "blocks", F.pmod(F.xxhash64("item"), "blocks").alias("block")
        )
        .agg(F.collect_list("item").alias("items"))
    )
    earlier_blocks = blocks.filter(F.col("block") < F.col("blocks") - 1).select(
        "basket",
        F.explode(F.sequence(F.col("block") + 1, F.col("blocks") - 1)).alias("block"),
        F.col("items").alias("earlier_items"),
    )
    cross_block_pairs = (
        earlier_blocks.repartition("basket", "block")
        .join(blocks, ["basket", "block"])
        .select(F.explode("earlier_items").alias("one"), "items")
        .select("one", F.explode("items").alias("two"))
        .select(
            F.least("one", "two").alias("item"), F.greatest("one", "two").alias("other")
        )
    )
    return _generate_pairs(blocks).unionByName(cross_block_pairs)


def _probe_deferred_baskets(
    pairs: DataFrame, deferred: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Return one row per pair and basket, where the basket contains both items and was deferred for either.

    Each item has few deferred baskets, so they are replicated per salt to spread a hot item's pairs across tasks.
    """
    salted = deferred.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    matches = [
        pairs.withColumn("salt", F.pmod(F.hash(probe_key), F.lit(_NUM_SALTS)))
        .join(salted.withColumnRenamed("item", deferred_key), [deferred_key, "salt"])
        .join(
            large_baskets.select("basket", F.col("item").alias(probe_key)),
            ["basket", probe_key],
            "left_semi",
        )
        .select("item", "other", "basket")
        for deferred_key, probe_key in (("item", "other"), ("other", "item"))
    ]
    return matches[0].union(matches[1]).distinct()
