"""Tests for the ML jobs: accuracy on held-out sales, absence of data leakage, and model persistence."""

import unicodedata
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F

from bateia.dataset import SalesData
from bateia.learning import (
    categories,
    demand,
    jobs,
    queries,
    recommendations,
    repeat_purchase,
)
from bateia.learning.segments import SegmentModel, fit_segments
from bateia.operators.periods import Period
from bateia.plans.lookups import PRODUCT_CATEGORIES
from tests.support import make_bronze_df, make_df, collect_rows, sale, make_silver_df

YEAR = Period(date(2023, 1, 1), date(2023, 12, 31))
FEATURE_SCHEMA = "id_cliente bigint, recency_days int, orders bigint, revenue double"


@pytest.fixture(scope="module")
def data(spark, given_tables) -> SalesData:
    return SalesData(spark, str(given_tables / "sf0.01"))


def test_segments_are_compact_with_correct_centroid_distances(spark, data):
    segments_pdf = queries.customer_segments(spark, data.folder).toPandas()
    features = np.log1p(
        segments_pdf[["recency_days", "orders", "revenue"]]
        .fillna(0)
        .clip(lower=0)
        .to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = segments_pdf["segment"].to_numpy()
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)

    np.testing.assert_allclose(
        segments_pdf["distance"],
        distances[np.arange(len(segments_pdf)), labels],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (segments_pdf["distance"] ** 2).sum() <= 0.35 * (features**2).sum()


def test_segment_model_ignores_row_order_and_can_be_reloaded(spark, lake):
    rows = [(i, i * 7 % 400, i % 9, float(i * 37 % 1000 - 50)) for i in range(120)]
    rows.append((-1, 0, 0, None))
    customers_df = make_df(spark, FEATURE_SCHEMA, rows)
    fit_segments(customers_df, attempts=1).save(lake.segment_model)
    reloaded = SegmentModel.load(lake.segment_model)
    refitted = fit_segments(
        make_df(spark, FEATURE_SCHEMA, reversed(rows)).repartition(5), attempts=1
    )
    assert collect_rows(
        reloaded.assign(customers_df), "id_cliente", "segment"
    ) == collect_rows(refitted.assign(customers_df), "id_cliente", "segment")


def test_customers_with_identical_features_form_one_segment(spark):
    customers_df = make_df(
        spark, FEATURE_SCHEMA, [(customer_id, 3, 1, 9.9) for customer_id in range(3)]
    )
    assert set(
        collect_rows(
            fit_segments(customers_df, attempts=1).assign(customers_df),
            "segment",
            "distance",
        )
    ) == {(0, 0.0)}


def test_predicted_categories_match_most_frequent_sales_category(spark, data, lake):
    metrics = jobs.suggest_categories(
        data.bronze, data.categories, lake.category_suggestions, lake.path("model")
    )
    lookup = dict(collect_rows(data.categories))
    category_counts = defaultdict(Counter)
    for name, category in collect_rows(data.bronze, "produto", "categoria_produto"):
        if name and name.strip(" ") and name not in lookup:
            category_counts[name][category] += 1

    predictions = collect_rows(lake.category_suggestions.read())
    assert {row[0]: row[1] for row in predictions} == {
        name: counts[None] for name, counts in category_counts.items()
    }
    assert all(
        category in lookup.values() and 0 <= confidence <= 1
        for _, _, category, confidence in predictions
    )
    matches = []
    for name, _, category, _ in predictions:
        if max_count := max(
            category_counts[name][label] for label in set(lookup.values())
        ):
            matches.append(category_counts[name][category] == max_count)
    assert (
        metrics["agreeing_share"] == pytest.approx(np.mean(matches))
        and np.mean(matches) >= 0.95
    )


def test_saved_category_model_ignores_case_accents_and_spaces(spark, lake):
    spellings = [
        "Câmera nova",
        " CAMERA NOVA ",
        unicodedata.normalize("NFD", "câmera nova"),
    ]
    sales = [
        sale(produto=name, categoria_produto=None)
        for name in [*spellings, "???", "Notebook", " ", None]
    ]
    metrics = jobs.suggest_categories(
        make_bronze_df(spark, *sales),
        PRODUCT_CATEGORIES,
        lake.category_suggestions,
        lake.path("model"),
    )
    assert metrics == {"agreeing_share": None}
    assert {row[0] for row in collect_rows(lake.category_suggestions.read())} == {
        *spellings,
        "???",
    }

    names_df = make_df(spark, "produto string", zip(spellings))
    predictions_df = categories.predict_categories(
        categories.CategoryModel.load(spark, lake.path("model")), names_df
    )
    ((category, _),) = set(
        collect_rows(predictions_df, "predicted_category", "confidence")
    )
    assert category == "Eletrônicos"


def test_category_model_keeps_full_vocabulary_of_large_lookup(spark):
    lookup_df = spark.range(270_000).selectExpr(
        "concat('item', id) AS produto", "if(id % 3 = 0, 'A', 'B') AS categoria"
    )
    predictions_df = categories.predict_categories(
        categories.fit_category_model(spark, lookup_df), lookup_df
    )
    assert predictions_df.where("predicted_category = categoria").count() == 270_000


def test_category_confidence_is_the_naive_bayes_posterior(spark):
    model = categories.fit_category_model(
        spark, {"red cup": "A", "red pan": "A", "red hat": "B"}
    )
    score_a = 2.05 * 2.05 * 0.05 / 4.2**2
    score_b = 1.05 * 1.05 * 1.05 / 2.2**2
    predictions_df = categories.predict_categories(
        model, make_df(spark, "produto string", [("new red HAT",), ("?",)])
    )
    assert collect_rows(predictions_df) == [
        ("?", "A", pytest.approx(2.05 / 3.1)),
        ("new red HAT", "B", pytest.approx(score_b / (score_a + score_b))),
    ]


def test_forecast_beats_both_baselines_on_held_out_days(spark, given_tables, lake):
    data = SalesData(spark, str(given_tables / "sf0.1"))
    training_period = Period(date(2023, 1, 1), date(2024, 2, 29))
    errors = jobs.forecast_products(
        data.silver, data.categories, training_period, 14, lake.demand_forecast
    )
    assert lake.demand_forecast.read().count() == 14 * data.categories.count()
    assert errors["forecast_units"] < 0.9 * min(
        errors["last_week_units"], errors["mean_units"]
    )


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    training_period = Period(date(2023, 1, 2), date(2023, 3, 26))
    days = [
        training_period.start + timedelta(days=offset)
        for offset in range(training_period.days)
    ]
    past_sales = [
        sale(day, quantidade=8 if day.weekday() == 5 else 1) for day in days
    ] + [sale(days[0], quantidade=-9)]
    products_df = make_df(spark, "produto string", [("Notebook",), ("Tablet",)])

    def run_forecast(*future_sales):
        return demand.forecast_demand(
            make_silver_df(spark, *past_sales, *future_sales),
            products_df,
            training_period,
            7,
        )

    rows = collect_rows(run_forecast(sale(date(2023, 3, 27), quantidade=999)))
    assert [row[3] for row in rows] == pytest.approx(
        [1, 1, 1, 1, 1, 8, 1] + [0] * 7, rel=0.05
    )
    assert [row[2] for row in rows] == [999] + [0] * 13
    assert [row[4] for row in rows] == [1, 1, 1, 1, 1, 8, 1] + [0] * 7
    assert [row[3] for row in collect_rows(run_forecast())] == [row[3] for row in rows]


def test_repeat_purchase_model_meets_auc_threshold_without_data_leakage(
    spark, data, lake
):
    metrics = jobs.score_repeat_purchases(
        data.silver, YEAR, 60, lake.repeat_scores, lake.path("model")
    )
    scores = collect_rows(lake.repeat_scores.read())
    purchases = collect_rows(
        data.silver.dropna(subset=["id_cliente", "data"]), "id_cliente", "data"
    )
    holdout_buyers = {
        customer
        for customer, day in purchases
        if date(2024, 1, 1) <= day <= date(2024, 2, 29)
    }
    training_buyers = {customer for customer, day in purchases if day.year == 2023}
    assert [row[:2] for row in scores] == [
        (customer, customer in holdout_buyers) for customer in sorted(training_buyers)
    ]

    positive_scores, negative_scores = (
        np.array([row[2] for row in scores if row[1] == label])
        for label in (True, False)
    )
    auc = (
        (positive_scores[:, None] > negative_scores)
        + 0.5 * (positive_scores[:, None] == negative_scores)
    ).mean()
    assert auc >= 0.8 and metrics["area_under_roc"] == pytest.approx(auc, abs=1e-12)

    past_days_df = repeat_purchase.get_purchase_days(data.silver, YEAR)
    for model in (
        PipelineModel.load(lake.path("model")),
        repeat_purchase.fit_repeat_model(past_days_df, YEAR.end),
    ):
        past_only_scores = collect_rows(
            repeat_purchase.score_customers(model, past_days_df, YEAR.end),
            "id_cliente",
            "probability",
        )
        assert past_only_scores == [
            (customer, probability) for customer, _, probability in scores
        ]


def test_repeat_probability_is_zero_without_repeat_purchases(spark):
    days_df = make_df(
        spark,
        "id_cliente bigint, data date",
        [(1, date(2023, 1, 5)), (2, date(2023, 2, 5))],
    )
    scores_df = repeat_purchase.score_customers(
        repeat_purchase.fit_repeat_model(days_df, YEAR.end), days_df, YEAR.end
    )
    assert collect_rows(scores_df) == [(1, False, 0.0), (2, False, 0.0)]


def test_scoring_works_in_session_with_observed_metric(spark):
    # Spark cannot serialize a session once it has observed a metric, so use a new session instead of the shared one.
    spark = spark.newSession()
    spark.range(1).observe(Observation(), F.count("*").alias("rows")).collect()
    purchases = [
        (1, date(2023, 1, 5)),
        (1, date(2023, 12, 5)),
        (2, date(2023, 2, 5)),
        (2, date(2023, 12, 6)),
    ]
    days_df = make_df(spark, "id_cliente bigint, data date", purchases)
    scores_df = repeat_purchase.score_customers(
        repeat_purchase.fit_repeat_model(days_df, YEAR.end), days_df, YEAR.end
    )
    assert collect_rows(scores_df) == [(1, False, 1.0), (2, False, 1.0)]


def test_repeat_scores_match_pipeline_transform(data, lake):
    days_df = repeat_purchase.get_purchase_days(data.silver, YEAR)
    repeat_purchase.fit_repeat_model(days_df, YEAR.end).save(lake.path("model"))
    model = PipelineModel.load(lake.path("model"))
    transformed_df = model.transform(
        repeat_purchase._build_features_and_label(days_df, YEAR.end, 60)
    )
    expected = collect_rows(
        transformed_df.select("id_cliente", vector_to_array(F.col("probability"))[1])
    )
    scores = collect_rows(
        repeat_purchase.score_customers(model, days_df, YEAR.end),
        "id_cliente",
        "probability",
    )
    assert dict(scores) == pytest.approx(dict(expected), abs=1e-6)


def test_recommendations_beat_popularity_baseline_on_held_out_sales(
    spark, given_tables, lake
):
    silver_df = SalesData(spark, str(given_tables / "sf0.1")).silver
    metrics = jobs.recommend_to_customers(silver_df, YEAR, lake.recommendations)
    products_by_customer = defaultdict(set)
    holdout_purchases = set()
    columns = ["id_cliente", "id_produto", "data"]
    for customer, product, day in collect_rows(
        silver_df.dropna(subset=columns), *columns, ordered=True
    ):
        if day.year == 2023:
            products_by_customer[customer].add(product)
        elif day.year > 2023:
            holdout_purchases.add((customer, product))

    buyer_counts = Counter(
        product for purchased in products_by_customer.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recs_by_customer = defaultdict(list)
    for customer, rank, product, score in collect_rows(lake.recommendations.read()):
        recs_by_customer[customer].append((rank, product, score))
    hits = Counter()
    for customer, purchased in products_by_customer.items():
        baseline = [
            product
            for product in popular_products[: len(purchased) + 5]
            if product not in purchased
        ][:5]
        ranks, recommended, scores = (
            zip(*recs_by_customer[customer]) if baseline else ((), (), ())
        )
        assert ranks == tuple(range(1, len(baseline) + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(recommended) - purchased) == len(baseline) and all(
            product in buyer_counts for product in recommended
        )
        hits["hits"] += sum(
            (customer, product) in holdout_purchases for product in recommended
        )
        hits["baseline_hits"] += sum(
            (customer, product) in holdout_purchases for product in baseline
        )
    assert metrics == hits and hits["hits"] > 1.3 * hits["baseline_hits"]


def test_customers_get_fewer_recommendations_only_when_candidates_are_exhausted(spark):
    purchases = (
        [(1, product) for product in range(8)]
        + [(2, product) for product in range(6)]
        + [(3, 0)]
    )
    purchases_df = make_df(
        spark, "id_cliente bigint, id_produto bigint", purchases
    ).withColumn("last_bought", F.lit(YEAR.end))
    recommended = collect_rows(
        recommendations.recommend(purchases_df, YEAR.end), "id_cliente", "id_produto"
    )
    assert [product for customer, product in recommended if customer == 2] == [6, 7]
    assert Counter(customer for customer, _ in recommended) == {2: 2, 3: 5}


def test_recommends_remaining_products_when_customer_bought_nearly_all(spark):
    purchases = [(1, product) for product in range(2500) if product % 1000 != 999] + [
        (2**40, 999),
        (2**40, 1999),
    ]
    purchases_df = make_df(
        spark, "id_cliente bigint, id_produto bigint", purchases
    ).withColumn("last_bought", F.lit(YEAR.end))
    recommended_df = recommendations.recommend(
        purchases_df, YEAR.end, clusters=2
    ).where("id_cliente = 1")
    assert collect_rows(recommended_df, "id_produto") == [(999,), (1999,)]
