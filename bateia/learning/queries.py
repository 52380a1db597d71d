"""Run the training jobs on a folder of source tables, write to a scratch lakehouse and return the output."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from bateia.dataset import FIRST_DAY, TODAY, SalesData
from bateia.learning import jobs
from bateia.learning.features import customer_features
from bateia.operators.periods import Period
from bateia.sources.lakehouse import Lakehouse


def customer_feature_table(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return each customer's recency, frequency, spend and preference features as of `today`."""
    features_table = Lakehouse.scratch(spark).customer_features
    jobs.load_features(
        SalesData(spark, folder).silver, Period(FIRST_DAY, today), features_table
    )
    return features_table.read()


def customer_segments(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    lakehouse = Lakehouse.scratch(spark)
    segments_table = lakehouse.customer_segments
    features = customer_features(
        SalesData(spark, folder).silver, Period(FIRST_DAY, today)
    )
    jobs.segment_customers(features, segments_table, lakehouse.segment_model)
    return segments_table.read()


def predict_missing_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for each product name missing from the lookup."""
    data = SalesData(spark, folder)
    lakehouse = Lakehouse.scratch(spark)
    suggestions_table = lakehouse.category_suggestions
    jobs.suggest_categories(
        data.bronze,
        data.categories,
        suggestions_table,
        lakehouse.path("category_model"),
    )
    return suggestions_table.read()


def forecast_product_demand(
    spark: SparkSession,
    folder: str,
    last_training_day: date = Period.previous_month(TODAY).end,
    horizon: int = 14,
) -> DataFrame:
    """Return forecast and actual units for each product in the lookup for the days after `last_training_day`."""
    data = SalesData(spark, folder)
    forecast_table = Lakehouse.scratch(spark).demand_forecast
    jobs.forecast_products(
        data.silver,
        data.categories,
        Period(FIRST_DAY, last_training_day),
        horizon,
        forecast_table,
    )
    return forecast_table.read(["produto", "data", "actual_units", "forecast_units"])


def predict_repeat_purchase(
    spark: SparkSession, folder: str, today: date = TODAY, horizon: int = 60
) -> DataFrame:
    """Return the purchase probability and outcome for last year's customers in this year's first `horizon` days."""
    lakehouse = Lakehouse.scratch(spark)
    scores_table = lakehouse.repeat_scores
    silver = SalesData(spark, folder).silver
    jobs.score_repeat_purchases(
        silver,
        _get_previous_year(today),
        horizon,
        scores_table,
        lakehouse.path("repeat_purchase_model"),
    )
    return scores_table.read()


def recommend_products(
    spark: SparkSession, folder: str, today: date = TODAY, k: int = 5
) -> DataFrame:
    """Recommend `k` unpurchased products to each of last year's customers."""
    recommendations_table = Lakehouse.scratch(spark).recommendations
    jobs.recommend_to_customers(
        SalesData(spark, folder).silver,
        _get_previous_year(today),
        recommendations_table,
        k,
    )
    return recommendations_table.read()


def _get_previous_year(today: date) -> Period:
    last_day = date(today.year, 1, 1) - timedelta(days=1)
    return Period(date(last_day.year, 1, 1), last_day)
