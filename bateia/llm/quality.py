"""Document quality classifier: kernel ridge regression on document statistics with probability calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the model size is independent
of the number of labels. Each partition computes partial sums of the normal equations per fold. These sums are
sufficient to select the ridge penalty by cross-validation and to solve for the weights. Isotonic regression on
out-of-fold scores then maps scores to probabilities. Training uses every labelled row.
"""

import math
import operator
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.llm.frames import materialize, make_unique_column_name
from bateia.llm.tasks import code_points, map_texts

THRESHOLD = 0.3
_FOLDS = 5
_RIDGE_PENALTIES = (0.01, 0.1, 1.0, 10.0)
_SCORE_BINS = 500
_PUNCTUATION = ".,;:?!'\"()-’。，"
_UPPER, _LOWER, _DIGIT, _SPACE, _MARK, _SYMBOL = range(6)


def compute_document_statistics(text: str) -> list[float]:
    """Compute length, character class and repetition statistics over the full text.

    Ratios are square-root transformed to spread out small values.
    """
    words = text.lower().split()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    n_chars = max(1, len(text))
    n_words = max(1, len(words))
    n_lines = max(1, len(lines))
    class_counts = np.bincount(
        _character_classes().take(code_points(text)), minlength=6
    ).tolist()
    word_counts = Counter(words)
    ratios = [
        class_counts[_UPPER] / max(1, class_counts[_UPPER] + class_counts[_LOWER]),
        class_counts[_DIGIT] / n_chars,
        class_counts[_SPACE] / n_chars,
        class_counts[_MARK] / n_chars,
        class_counts[_SYMBOL] / n_chars,
        1 - len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        1 - len(set(zip(words, words[1:], words[2:]))) / max(1, len(words) - 2),
        1 - sum(map(len, set(lines))) / max(1, sum(map(len, lines))),
        sum(not line.endswith((".", "?", "!", "。")) for line in lines) / n_lines,
    ]
    lengths = [
        len(words),
        n_words / n_lines,
        (len(text) - class_counts[_SPACE]) / n_words,
    ]
    return [*map(math.log1p, lengths), 1 / math.sqrt(n_words), *map(math.sqrt, ratios)]


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map whose dot products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, std: np.ndarray, size: int, seed: int
    ) -> "FourierFeatures":
        """Sample a feature map with `size` random features.

        The kernel bandwidth is the square root of the number of statistics, roughly the distance between two documents.
        """
        rng = np.random.default_rng(seed)
        bandwidth = np.maximum(std, 0.02)[:, None] * math.sqrt(len(mean))
        return cls(
            mean,
            rng.standard_normal((len(mean), size)) / bandwidth,
            rng.uniform(0, 2 * np.pi, size),
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the features for each row, with an intercept column of ones appended."""
        cosines = np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        ) * math.sqrt(2 / len(self.phases))
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` and an isotonic calibration curve from `scores` to `probabilities`; a few kilobytes in total."""

    features: FourierFeatures | None
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability of label 1, computed from the full text only.

        Null and empty texts are scored as texts with no words. Other columns are preserved, and empty input
        returns no rows. A model trained without labels always predicts 0.5.
        """
        return docs.withColumn(
            "score", map_texts(docs.sparkSession, self.predict, "double")
        )

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least `threshold`, preserving duplicates and the input columns."""
        score_col = make_unique_column_name(docs, "score")
        scored_df = docs.withColumn(
            score_col, map_texts(docs.sparkSession, self.predict, "double")
        )
        return scored_df.filter(F.col(score_col) >= threshold).drop(score_col)

    def predict(self, texts: list[str]) -> np.ndarray:
        return self.from_statistics(np.array(_compute_statistics_batch(texts)))

    def from_statistics(self, statistics: np.ndarray) -> np.ndarray:
        if self.features is None:
            return np.full(len(statistics), 0.5)
        return np.interp(
            self.features(statistics) @ self.weights, self.scores, self.probabilities
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, *, n_features: int = 384, seed: int = 0
) -> QualityModel:
    """Train a model on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Labels with a null id or value are ignored, and multiple labels for the same id are averaged.
    """
    return _fit(
        docs.select("doc_id", _statistics_column(docs).alias("statistics")),
        labels,
        n_features,
        seed,
    )


def fit_and_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id` and `score` per row, like `fit_quality_model` then `score`, but read the texts only once."""
    stats_df = materialize(
        docs.select("doc_id", _statistics_column(docs).alias("statistics"))
    )
    return stats_df.select(
        "doc_id", _fit_score_column(stats_df, "statistics", labels).alias("score")
    )


def fit_and_filter(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Train a model and return the rows that score at least `threshold`.

    Equivalent to `fit_quality_model` then `keep_good`, but statistics are computed once and materialized with the rows.
    """
    temp_col = make_unique_column_name(docs, "statistics")
    stats_df = materialize(docs.withColumn(temp_col, _statistics_column(docs)))
    return (
        stats_df.withColumn(temp_col, _fit_score_column(stats_df, temp_col, labels))
        .filter(F.col(temp_col) >= threshold)
        .drop(temp_col)
    )


def _statistics_column(docs: DataFrame) -> Column:
    return map_texts(docs.sparkSession, _compute_statistics_batch, "array<double>")


def _fit_score_column(stats_df: DataFrame, stats_col: str, labels: DataFrame) -> Column:
    model = _fit(
        stats_df.select("doc_id", F.col(stats_col).alias("statistics")), labels
    )

    def score_batch(statistics: pa.Array) -> pa.Array:
        return pa.array(model.from_statistics(_as_matrix(statistics)))

    return F.arrow_udf(score_batch, "double")(stats_col)


def _fit(
    stats_df: DataFrame, labels: DataFrame, n_features: int = 384, seed: int = 0
) -> QualityModel:
    """Train a model on precomputed statistics, so that the join with the labels does not shuffle any text."""
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    fold = F.pmod(F.xxhash64("statistics"), F.lit(_FOLDS)).alias("fold")
    train_df = materialize(
        stats_df.join(mean_labels, "doc_id").select("statistics", "label", fold)
    )
    if train_df.isEmpty():
        return QualityModel(None, *[np.zeros(0)] * 3)
    summary = train_df.select(
        Summarizer.metrics("mean", "std").summary(array_to_vector("statistics"))
    ).first()[0]
    features = FourierFeatures.draw(
        summary.mean.toArray(), summary.std.toArray(), n_features, seed
    )

    fold_grams = _build_normal_equations(train_df, features)
    total_gram = fold_grams.sum(axis=0)
    penalty = min(
        _RIDGE_PENALTIES,
        key=lambda p: sum(
            _squared_error(gram, _solve_ridge(total_gram - gram, p))
            for gram in fold_grams
        ),
    )
    held_out_weights = np.array(
        [_solve_ridge(total_gram - gram, penalty) for gram in fold_grams]
    )
    return QualityModel(
        features,
        _solve_ridge(total_gram, penalty),
        *_calibrate(train_df, features, held_out_weights)
    )


def fit_isotonic(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression with the pool adjacent violators algorithm (PAVA).

    Bins must be sorted by ascending score. Returns the mean score and positive rate of each pool.
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positive_sums, sizes = np.array(pools).T
    return score_sums / sizes, positive_sums / sizes


def _compute_statistics_batch(texts: list[str]) -> list[list[float]]:
    return [compute_document_statistics(text) for text in texts]


def _as_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(len(statistics), -1)


def _build_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return each fold's Gram matrix of the features, with the label appended as the last column."""
    size = len(features.phases) + 2
    partial_sums = train_df.mapInArrow(
        partial(_sum_products, features, size), "row long, sums array<double>"
    )
    totals = np.zeros((_FOLDS * size, size))
    for row_idx, sums in (
        partial_sums.groupBy("row")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    ):
        totals[row_idx] = sums.toArray()
    return totals.reshape(_FOLDS, size, size)


def _sum_products(
    features: FourierFeatures, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fold_grams = np.zeros((_FOLDS, size, size))
    for batch in batches:
        rows = np.column_stack(
            [features(_as_matrix(batch["statistics"])), batch["label"].to_numpy()]
        )
        for fold in range(_FOLDS):
            fold_rows = rows[batch["fold"].to_numpy() == fold]
            fold_grams[fold] += fold_rows.T @ fold_rows
    if fold_grams.any():
        yield pa.record_batch(
            {
                "row": np.arange(_FOLDS * size),
                "sums": pa.array(list(fold_grams.reshape(-1, size))),
            }
        )


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the ridge weights, applying only a negligible penalty to the intercept."""
    penalties = np.append(np.full(len(gram) - 2, penalty), 1e-6)
    return np.linalg.solve(gram[:-1, :-1] + np.diag(penalties), gram[:-1, -1])


def _squared_error(gram: np.ndarray, weights: np.ndarray) -> float:
    augmented_weights = np.append(weights, -1)
    return augmented_weights @ gram @ augmented_weights


def _calibrate(
    train_df: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the calibration curve to a histogram of the out-of-fold scores of all training examples."""

    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            np.clip(
                (features(_as_matrix(statistics)) * weights[folds.to_numpy()]).sum(
                    axis=1
                ),
                -0.5,
                1.5,
            )
        )

    scored_df = train_df.select(
        F.arrow_udf(score_out_of_fold, "double")("statistics", "fold").alias("score"),
        "label",
    )
    bins = scored_df.groupBy(F.floor(F.col("score") * _SCORE_BINS)).agg(
        F.avg("score"), F.sum("label"), F.count("*")
    )
    return fit_isotonic(*np.array(sorted(bins.collect()), float).T[1:])


@cache
def _character_classes() -> np.ndarray:
    category_to_class = {
        "Lu": _UPPER,
        "Nd": _DIGIT,
        **dict.fromkeys(("Ll", "Lt", "Lm", "Lo", "Mn", "Mc"), _LOWER),
    }
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.fromiter(
        (category_to_class.get(category, _SYMBOL) for category in categories), np.uint8
    )
    classes[[code for code in range(0x3001) if chr(code).isspace()]] = _SPACE
    classes[code_points(_PUNCTUATION)] = _MARK
    return classes
