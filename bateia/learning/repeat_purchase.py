"""Predict repeat purchases with logistic regression on customer recency, tenure and purchase frequency.

Training features are computed as of one horizon before the end of the history, and the label is whether the
customer bought during that final horizon. This prevents later sales from leaking into training.
"""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.operators.guards import require_non_empty
from bateia.operators.periods import Period
from bateia.plans.customers import filter_identified_sales

_RECENT_DAYS = (30, 90, 180)
_FEATURES = (
    "recency",
    "tenure",
    "visits",
    *(f"visits_{days}" for days in _RECENT_DAYS),
)


def get_purchase_days(silver: DataFrame, period: Period) -> DataFrame:
    """Return each customer's distinct purchase dates in the period."""
    return (
        filter_identified_sales(silver.filter(period.contains()))
        .select("id_cliente", "data")
        .distinct()
    )


def fit_repeat_model(
    purchase_days: DataFrame, history_end: date, horizon: int = 60
) -> PipelineModel:
    """Fit the model on the output of `get_purchase_days`, using dates up to `history_end`."""
    training_data = _build_features_and_label(
        purchase_days, history_end - timedelta(days=horizon), horizon
    )
    require_non_empty(
        training_data,
        f"of customers with a purchase more than {horizon} days before {history_end}",
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    pipeline = Pipeline(
        stages=[assembler, LogisticRegression(regParam=0.001, tol=1e-5)]
    )
    return pipeline.fit(
        training_data.withColumn("label", F.col("bought_again").cast("double"))
    )


def score_customers(
    model: PipelineModel, purchase_days: DataFrame, as_of: date, horizon: int = 60
) -> DataFrame:
    """Return the `probability` and outcome of a purchase within `horizon` days for each customer known at `as_of`.

    The coefficients are applied as a column expression, so scoring stays within whole-stage codegen.
    """
    regression = model.stages[-1]
    terms = (
        F.col(name) * weight
        for name, weight in zip(_FEATURES, regression.coefficients.toArray().tolist())
    )
    # A model trained on a single class has an infinite intercept, which gives a probability of exactly 0 or 1.
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(regression.intercept))))
    features = _build_features_and_label(purchase_days, as_of, horizon)
    return features.select(
        "id_cliente", "bought_again", F.round(probability, 6).alias("probability")
    )


def compute_roc_auc(scores: DataFrame) -> float:
    """Return the ROC AUC: the probability that a repeat buyer scores higher than a non-repeat buyer."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", numBins=0
    )
    return evaluator.evaluate(
        scores.withColumn("label", F.col("bought_again").cast("double"))
    )


def _build_features_and_label(
    purchase_days: DataFrame, as_of: date, horizon: int
) -> DataFrame:
    """Build features from purchases up to `as_of` and the `bought_again` label from the next `horizon` days."""
    age_days = F.datediff(F.lit(as_of), "data")
    past_age_days = F.when(age_days >= 0, age_days)
    return (
        purchase_days.filter(age_days >= -horizon)
        .groupBy("id_cliente")
        .agg(
            F.log1p(F.min(past_age_days)).alias("recency"),
            F.log1p(F.max(past_age_days)).alias("tenure"),
            F.log1p(F.count(past_age_days)).alias("visits"),
            *(
                F.log1p(F.count_if(past_age_days < window_days)).alias(
                    f"visits_{window_days}"
                )
                for window_days in _RECENT_DAYS
            ),
            F.bool_or(age_days < 0).alias("bought_again"),
        )
        .filter(F.col("recency").isNotNull())
    )
