"""Training jobs that fit on historical data, save the model and output, and evaluate on later data.

Model paths must not already exist. Saved models are never overwritten, since existing scores may depend on them.
"""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame

from bateia.jobs.logs import logged
from bateia.learning import categories, demand, recommendations, repeat_purchase
from bateia.learning.features import customer_features
from bateia.learning.segments import FEATURES, fit_segments
from bateia.operators.lookups import Lookup
from bateia.operators.periods import Period
from bateia.session import checkpoint
from bateia.sources.tables import Table

log = logging.getLogger(__name__)

Metrics = dict[str, float | None]


def load_features(silver: DataFrame, period: Period, output_table: Table) -> None:
    """Write the customer features as of the period's last day."""
    with logged("load of customer features"):
        output_table.overwrite(customer_features(silver, period))


def segment_customers(
    features: DataFrame, output_table: Table, model_table: Table
) -> None:
    """Write each customer's segment, and save the scaling parameters and centroids for assigning new customers."""
    with logged("customer segmentation"):
        customers = checkpoint(features.select("id_cliente", *FEATURES))
        model = fit_segments(customers)
        model.save(model_table)
        output_table.overwrite(model.assign(customers))


def suggest_categories(
    bronze: DataFrame, lookup: Lookup, output_table: Table, model_path: str
) -> Metrics:
    """Write predicted categories for products missing from the lookup. Return the agreement rate with their sales."""
    with logged("category prediction"):
        model = categories.fit_category_model(bronze.sparkSession, lookup)
        model.save(model_path)
        unmatched = checkpoint(categories.find_unmatched_products(bronze, lookup))
        output_table.overwrite(
            categories.predict_categories(
                model, categories.count_uncategorized_rows(unmatched)
            )
        )
        return _report_metrics(
            "Category prediction",
            {"agreeing_share": categories.compute_agreement_rate(model, unmatched)},
        )


def forecast_products(
    silver: DataFrame,
    products: DataFrame,
    history: Period,
    horizon: int,
    output_table: Table,
) -> Metrics:
    """Write the demand forecast. Return the sum of squared errors for the forecast and two baselines."""
    with logged("demand forecast"):
        output_table.overwrite(
            demand.forecast_demand(silver, products, history, horizon)
        )
        return _report_metrics(
            "Squared errors", demand.sum_squared_errors(output_table.read())
        )


def score_repeat_purchases(
    silver: DataFrame,
    history: Period,
    horizon: int,
    output_table: Table,
    model_path: str,
) -> Metrics:
    """Write each customer's purchase probability for the `horizon` days after `history`. Return the ROC AUC."""
    with logged("repeat purchase scoring"):
        history_with_horizon = Period(
            history.start, history.end + timedelta(days=horizon)
        )
        purchase_days = checkpoint(
            repeat_purchase.get_purchase_days(silver, history_with_horizon)
        )
        model = repeat_purchase.fit_repeat_model(purchase_days, history.end, horizon)
        model.save(model_path)
        output_table.overwrite(
            repeat_purchase.score_customers(model, purchase_days, history.end, horizon)
        )
        return _report_metrics(
            "Repeat purchases",
            {"area_under_roc": repeat_purchase.compute_roc_auc(output_table.read())},
        )


def recommend_to_customers(
    silver: DataFrame, history: Period, output_table: Table, k: int = 5
) -> Metrics:
    """Write `k` recommendations per customer. Return hits on later purchases for them and a popularity baseline."""
    with logged("product recommendation"):
        purchases = checkpoint(recommendations.get_purchases(silver, history))
        output_table.overwrite(recommendations.recommend(purchases, history.end, k))
        holdout_purchases = checkpoint(
            recommendations.get_purchases(
                silver, Period(history.end + timedelta(days=1))
            )
        )
        hits = {
            "hits": recommendations.count_hits(output_table.read(), holdout_purchases),
            "baseline_hits": recommendations.count_hits(
                recommendations.recommend_most_popular(purchases, k), holdout_purchases
            ),
        }
        return _report_metrics("Recommendations", hits)


def _report_metrics(title: str, metrics: Metrics) -> Metrics:
    log.info(
        "%s: %s",
        title,
        ", ".join(f"{name} = {value}" for name, value in metrics.items()),
    )
    return metrics
