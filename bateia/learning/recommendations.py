"""Recommending products: what customers of similar taste buy, weighted towards what sells now.

All purchases are factored into tastes, and a customer belongs to the cluster of their strongest taste. Each
cluster ranks the whole catalogue once. A customer who has bought n products finds their best k unbought ones
among the cluster's first n + k. So the result is exact for the model while the work grows with the purchases,
not with customers times products.
"""

from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.operators.guards import require_non_empty
from bateia.operators.periods import Period
from bateia.operators.ranking import running_totals, top_k_per_group
from bateia.operators.skew import join_per_key
from bateia.plans.customers import filter_identified_sales
from bateia.session import checkpoint

# A cluster's counts are smoothed with this many imaginary purchases, spread like everyone's.
_PRIOR_PURCHASES = 50

_TREND_HALF_LIFE_DAYS = 30

# A shared account may own most of the catalogue, so a customer's places are made in blocks of this many.
_PLACES_PER_BLOCK = 1000


def get_purchases(silver: DataFrame, period: Period) -> DataFrame:
    """Each customer's distinct products in the period, with the date they were `last_bought`."""
    lines = filter_identified_sales(silver.filter(period.contains())).filter(
        F.col("id_produto").isNotNull()
    )
    return lines.groupBy("id_cliente", "id_produto").agg(
        F.max("data").alias("last_bought")
    )


def recommend(
    purchases: DataFrame, as_of: date, k: int = 5, clusters: int = 32, blocks: int = 8
) -> DataFrame:
    """For each customer, the `k` best products that others bought and they did not; fewer if there are no more.

    The factoring runs in `blocks` tasks; give it about one for every ten million purchases. Its random start
    depends on that number and on nothing else, so the same arguments give the same result on any cluster.
    """
    customers = checkpoint(
        _cluster_customers(
            require_non_empty(purchases, "of purchases"), clusters, blocks
        )
    )
    return _select_top_k_unpurchased(
        customers,
        _score_products_by_cluster(purchases, customers, as_of, clusters),
        purchases,
        k,
    )


def recommend_most_popular(purchases: DataFrame, k: int = 5) -> DataFrame:
    """The baseline: each customer's `k` unbought products with the most buyers."""
    customers = purchases.groupBy("id_cliente").agg(
        F.count("*").alias("bought"), F.lit(0).alias("cluster")
    )
    scores = purchases.groupBy("id_produto").agg(
        F.count("*").cast("double").alias("score"), F.lit(0).alias("cluster")
    )
    return _select_top_k_unpurchased(customers, scores, purchases, k)


def count_hits(recommendations: DataFrame, later_purchases: DataFrame) -> int:
    """How many of the recommended products their customers went on to buy."""
    return recommendations.join(
        later_purchases, ["id_cliente", "id_produto"], "left_semi"
    ).count()


def _cluster_customers(purchases: DataFrame, clusters: int, blocks: int) -> DataFrame:
    """Each customer's `cluster`, by non-negative implicit ALS on all purchases, and how many they `bought`."""
    customers = _index_ids(purchases, "id_cliente", "user")
    products = _index_ids(purchases, "id_produto", "item")
    pairs = join_per_key(purchases, customers, ["id_cliente"], F.col("count")).drop(
        "count"
    )
    pairs = join_per_key(pairs, products, ["id_produto"], F.col("count")).withColumn(
        "rating", F.lit(1.0)
    )
    als = ALS(
        rank=clusters,
        implicitPrefs=True,
        nonnegative=True,
        alpha=5,
        regParam=0.1,
        maxIter=8,
        seed=0,
    )
    tastes = (
        als.setNumBlocks(blocks).fit(pairs).userFactors.withColumnRenamed("id", "user")
    )
    strongest = F.array_position("features", F.array_max("features")).cast("int") - 1
    return customers.join(tastes, "user").select(
        "id_cliente", F.col("count").alias("bought"), strongest.alias("cluster")
    )


def _index_ids(purchases: DataFrame, column: str, number: str) -> DataFrame:
    """Each id with its `count` of purchases and a `number` of its own, since ALS takes only 32-bit ids."""
    counts = purchases.groupBy(column).count()
    return checkpoint(
        running_totals(counts, [], [F.col(column)], {number: F.lit(1)}).drop(
            f"{number}_overall"
        )
    )


def _score_products_by_cluster(
    purchases: DataFrame, customers: DataFrame, as_of: date, clusters: int
) -> DataFrame:
    """Every product's `score` in every cluster: its smoothed buyers there, times how recent its sales are."""
    recency = F.pow(
        0.5, F.datediff(F.lit(as_of), "last_bought") / _TREND_HALF_LIFE_DAYS
    )
    buyers = (F.count_if(F.col("cluster") == cluster) for cluster in range(clusters))
    products = (
        join_per_key(purchases, customers, ["id_cliente"], F.col("bought"))
        .groupBy("id_produto")
        .agg(
            F.array(*buyers).alias("buyers"),
            F.count("*").alias("all_buyers"),
            F.avg(recency).alias("trend"),
        )
    )
    prior = (
        _PRIOR_PURCHASES * F.col("all_buyers") / purchases.select(F.count("*")).scalar()
    )
    per_cluster = products.withColumn("prior", prior).select(
        "*", F.posexplode("buyers").alias("cluster", "here")
    )
    score = F.round((F.col("here") + F.col("prior")) * F.col("trend"), 9)
    return per_cluster.select("cluster", "id_produto", score.alias("score"))


def _select_top_k_unpurchased(
    customers: DataFrame, scores: DataFrame, purchases: DataFrame, k: int
) -> DataFrame:
    best_first = [F.desc("score"), F.col("id_produto")]
    ranking = running_totals(scores, ["cluster"], best_first, {"place": F.lit(1)}).drop(
        "place_overall"
    )
    last = F.col("bought") + k
    blocks = customers.withColumn(
        "first", F.explode(F.sequence(F.lit(1), last, F.lit(_PLACES_PER_BLOCK)))
    )
    places = F.explode(
        F.sequence("first", F.least(last, F.col("first") + _PLACES_PER_BLOCK - 1))
    )
    wanted = blocks.repartition("id_cliente", "first").select(
        "id_cliente", "cluster", places.alias("place")
    )
    candidates = join_per_key(wanted, ranking, ["cluster", "place"], -F.col("place"))
    unbought = candidates.join(purchases, ["id_cliente", "id_produto"], "left_anti")
    best = top_k_per_group(
        unbought, ["id_cliente"], [F.col("place")], k, "product_rank"
    )
    return best.select("id_cliente", "product_rank", "id_produto", "score")
