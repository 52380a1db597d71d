"""Predict categories for products missing from the lookup, using a model trained on the lookup's product names."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bateia.functions.text import fold, has_text
from bateia.operators.guards import require_non_empty
from bateia.operators.lookups import Lookup, to_dataframe, look_up
from bateia.operators.skew import join_per_key
from bateia.session import checkpoint

# Capped because each name is scored against every category and the categories are collected to the driver.
MAX_CATEGORIES = 10_000

# Keep additive smoothing low so that a product-type word seen in only one category outweighs the brand name.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes model stored as a table counting the `names` in each `category` that contain each `word`.

    Rows with a null word hold the category totals. Scoring joins against the table, so vocabulary size is unbounded.
    """

    counts: DataFrame

    def save(self, path: str) -> None:
        self.counts.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryModel":
        return cls(spark.read.parquet(path))

    @cached_property
    def categories(self) -> list[Row]:
        """The total `names` and `words` counts for each `category`, in alphabetical order."""
        name_count = F.col("names")
        is_total = F.col("word").isNull()
        totals = self.counts.groupBy("category").agg(
            F.sum(F.when(is_total, name_count)).alias("names"),
            F.sum(F.when(is_total, 0).otherwise(name_count)).alias("words"),
        )
        rows = totals.orderBy("category").take(MAX_CATEGORIES + 1)
        if len(rows) > MAX_CATEGORIES:
            raise ValueError(f"The lookup has more than {MAX_CATEGORIES} categories")
        return rows


def fit_category_model(spark: SparkSession, category_lookup: Lookup) -> CategoryModel:
    """Fit the model by counting words in the lookup's product names, ignoring case and accents."""
    entries = require_non_empty(
        to_dataframe(spark, category_lookup).dropna(), "of product categories"
    )
    words = F.explode(
        F.array_append(_extract_distinct_words("key"), F.lit(None).cast("string"))
    )
    category_words = (
        entries.groupBy(F.col("value").alias("category"), "key")
        .count()
        .select("category", words.alias("word"))
    )
    return CategoryModel(
        checkpoint(
            category_words.groupBy("category", "word").agg(F.count("*").alias("names"))
        )
    )


def predict_categories(model: CategoryModel, products: DataFrame) -> DataFrame:
    """Add `predicted_category` and `confidence` based on `produto`. Out-of-vocabulary words are ignored."""
    log_ratio_map = F.map_from_entries(
        F.collect_list(F.struct("category", F.log1p(F.col("names") / _SMOOTHING)))
    )
    by_word = model.counts.filter(F.col("word").isNotNull()).groupBy("word")
    vocabulary = checkpoint(
        by_word.agg(log_ratio_map.alias("gains"), F.sum("names").alias("names"))
    )
    words = (
        products.select("produto")
        .distinct()
        .withColumn("word", F.explode(_extract_distinct_words("produto")))
    )
    product_log_ratios = join_per_key(
        words, vocabulary, ["word"], F.col("names")
    ).groupBy("produto")
    product_log_ratios = product_log_ratios.agg(F.collect_list("gains").alias("_gains"))

    # Each in-vocabulary word adds the category's unseen-word log-likelihood, plus a log ratio if it occurs there.
    total_smoothing = _SMOOTHING * max(1, vocabulary.count())
    classes = F.arrays_zip(
        F.lit([row.category for row in model.categories]).alias("name"),
        F.lit([math.log(row.names + _SMOOTHING) for row in model.categories]).alias(
            "prior"
        ),
        F.lit(
            [
                math.log(_SMOOTHING / (row.words + total_smoothing))
                for row in model.categories
            ]
        ).alias("miss"),
    )

    def compute_log_score(category: Column) -> Column:
        def add_log_likelihood(acc: Column, log_ratios: Column) -> Column:
            return (
                acc
                + category.miss
                + F.coalesce(F.try_element_at(log_ratios, category["name"]), F.lit(0.0))
            )

        return F.round(
            F.coalesce(
                F.aggregate("_gains", category.prior, add_log_likelihood),
                category.prior,
            ),
            9,
        )

    scored = products.join(product_log_ratios, "produto", "left").withColumn(
        "_scores", F.transform(classes, compute_log_score)
    )
    max_score = F.array_max("_scores")
    softmax_denominator = F.aggregate(
        "_scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    predicted = F.element_at(
        classes, F.array_position("_scores", max_score).cast("int")
    )["name"]
    return scored.select(
        *products.columns,
        predicted.alias("predicted_category"),
        F.round(1 / softmax_denominator, 9).alias("confidence"),
    )


def find_unmatched_products(bronze: DataFrame, category_lookup: Lookup) -> DataFrame:
    """Count sales `lines` by product name and recorded category for products missing from the lookup."""
    counts = (
        bronze.filter(has_text("produto"))
        .groupBy("produto", "categoria_produto")
        .agg(F.count("*").alias("lines"))
    )
    return (
        look_up(counts, "produto", category_lookup, "listed")
        .filter(F.col("listed").isNull())
        .drop("listed")
    )


def count_uncategorized_rows(unmatched: DataFrame) -> DataFrame:
    """Count lines with a null category (`null_rows`) for each product from `find_unmatched_products`."""
    null_category_lines = F.when(
        F.col("categoria_produto").isNull(), F.col("lines")
    ).otherwise(0)
    return unmatched.groupBy("produto").agg(
        F.sum(null_category_lines).alias("null_rows")
    )


def compute_agreement_rate(model: CategoryModel, unmatched: DataFrame) -> float | None:
    """Return the fraction of unmatched products whose prediction is the most frequent known category in their sales.

    Those sales are not used in training. Returns None if no unmatched product was sold under a known category.
    """
    category = F.col("categoria_produto")
    lines = F.col("lines")
    labelled = predict_categories(
        model,
        unmatched.filter(category.isin([row.category for row in model.categories])),
    )
    matches_mode = F.max(
        F.when(category == F.col("predicted_category"), lines)
    ).eqNullSafe(F.max(lines))
    return (
        labelled.groupBy("produto")
        .agg(matches_mode.cast("int").alias("agrees"))
        .agg(F.avg("agrees"))
        .first()[0]
    )


def _extract_distinct_words(column: str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(fold(column), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
