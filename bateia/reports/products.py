"""Product rankings, ABC classification and market basket analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.functions.dates import month_start
from bateia.functions.money import revenue, to_cents
from bateia.operators.cooccurrence import shared_baskets, build_baskets_with_size
from bateia.operators.ranking import running_totals, top_k_per_group
from bateia.operators.skew import join_per_key
from bateia.session import checkpoint


def get_top_products_by_state(silver: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products by revenue for each month and state."""
    keys = ["sale_month", "uf_cliente"]
    totals = (
        silver.filter(F.col("data").isNotNull())
        .groupBy(month_start("data").alias("sale_month"), "uf_cliente", "produto")
        .agg(revenue().alias("revenue"), F.sum("quantidade").alias("units"))
    )
    ranked = top_k_per_group(totals, keys, _revenue_sort_order(), k, "product_rank")
    return ranked.select(*keys, "product_rank", "produto", "revenue", "units")


def assign_abc_classes(
    silver: DataFrame, a_share: float = 0.80, b_share: float = 0.95
) -> DataFrame:
    """Rank and classify products with positive revenue by cumulative share: A up to `a_share`, B up to `b_share`."""
    products = (
        silver.groupBy("produto")
        .agg(revenue().alias("revenue"))
        .filter(F.round("revenue", 2) > 0)
    )
    ranked = running_totals(
        products,
        [],
        _revenue_sort_order(),
        {"rank": F.lit(1), "cents": to_cents("revenue")},
    )
    preceding_share = (F.col("cents") - to_cents("revenue")) / F.col("cents_overall")
    return ranked.select(
        "produto",
        "revenue",
        F.col("rank").cast("int").alias("product_rank"),
        (F.col("cents") / F.col("cents_overall")).alias("cumulative_share"),
        F.when(preceding_share < a_share, "A")
        .when(preceding_share < b_share, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def compute_association_rules(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute association rules in both directions for product pairs that co-occur in at least `min_baskets` sales.

    `confidence` is the fraction of the antecedent's baskets that contain the consequent. `lift` is the ratio of
    observed co-occurrences to those expected if the products were independent.
    """
    baskets = build_baskets_with_size(sales, "id_venda", "id_produto")
    # An item below the minimum support cannot be in a frequent pair, so prune it before generating pairs.
    frequent_items = checkpoint(
        baskets.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    pairs = shared_baskets(
        join_per_key(baskets, frequent_items, ["item"], F.col("count")).drop("count"),
        min_baskets,
    )
    for side in ("item", "other"):
        pairs = join_per_key(
            pairs,
            frequent_items.toDF(side, f"{side}_baskets"),
            [side],
            F.col(f"{side}_baskets"),
        )

    # A basket of n products has n rows, so baskets can be counted without grouping by basket again.
    total_baskets = (
        baskets.groupBy("size")
        .count()
        .select(F.sum(F.col("count") / F.col("size")))
        .scalar()
    )
    lift = (
        F.col("shared")
        * total_baskets
        / (F.col("item_baskets").cast("double") * F.col("other_baskets"))
    )
    rules = [
        F.struct(
            F.col(antecedent).alias("id_produto"),
            F.col(consequent).alias("other_id_produto"),
            F.col("shared").alias("baskets"),
            (F.col("shared") / F.col(f"{antecedent}_baskets")).alias("confidence"),
            "lift",
        )
        for antecedent, consequent in (("item", "other"), ("other", "item"))
    ]
    return pairs.withColumn("lift", lift).select(F.inline(F.array(*rules)))


def _revenue_sort_order() -> list[Column]:
    return [F.round("revenue", 2).desc_nulls_last(), F.asc_nulls_last("produto")]
