"""Evaluate ML models against simple baselines on held-out data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, bag, run_sql
from tests.tables import create_df, line
from tillhouse.definitions import with_shared_subqueries
from tillhouse.ml import aisles, churn, demand, recommendations, segments
from tillhouse.ml.scorecard import SCORECARD_TABLE
from tillhouse.models.sales import to_sales, read_sales

CUTOFF_DATE = date(2025, 2, 24)
FORECAST_START = date(2025, 3, 10)


def select(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, with_shared_subqueries(query))[1]


def get_score_and_baseline(warehouse) -> tuple[float, float]:
    (row,) = warehouse.scan("gold", SCORECARD_TABLE).collect()
    return row.score, row.baseline


def area_under_roc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def test_forecast_beats_seasonal_naive_baseline(spark, warehouse, medium_data):
    line_counts = Counter(
        select(medium_data, "SELECT store, product_aisle, sale_day FROM dated_sales")
    )
    active_series = {
        key[:2] for key in line_counts if 0 < (FORECAST_START - key[2]).days <= 28
    }
    expected_keys = [
        (*series, FORECAST_START + timedelta(n))
        for series in active_series
        for n in range(14)
    ]
    rows = demand.demand_forecast(spark, medium_data, warehouse).collect()
    assert bag((*row[:3], row.actual_lines) for row in rows) == bag(
        (*k, line_counts[k]) for k in expected_keys
    )

    def predict_seasonal_naive(store, aisle, day):
        return line_counts[
            store,
            aisle,
            FORECAST_START + timedelta((day - FORECAST_START).days % 7 - 7),
        ]

    forecast, actual = np.array([row[3:] for row in rows]).T
    baseline = np.array([predict_seasonal_naive(*row[:3]) for row in rows])
    assert forecast.min() >= 0
    sse, baseline_sse = (
        ((predicted - actual) ** 2).sum() for predicted in (forecast, baseline)
    )
    assert sse <= 0.8 * baseline_sse
    assert get_score_and_baseline(warehouse) == pytest.approx((sse, baseline_sse))
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.3)

    train_df = read_sales(spark, medium_data).filter(F.col("sale_day") < FORECAST_START)
    train_only_rows = demand.forecast_lines(train_df, FORECAST_START).collect()
    assert_same_rows([row[:4] for row in train_only_rows], [row[:4] for row in rows])


def test_old_sales_contribute_to_weekly_seasonality(spark):
    def forecast_monday(*days):
        lines_df = create_df(
            spark, "grocery_transactions", [line(transaction_date=day) for day in days]
        )
        return (
            demand.forecast_lines(to_sales(lines_df), FORECAST_START, 1)
            .first()
            .forecast_lines
        )

    recent_days = ["2025-02-04", "2025-03-04"]
    assert forecast_monday(*recent_days, "2024-09-02") > forecast_monday(*recent_days)


def test_churn_scores_match_recency_baseline_auc_and_are_calibrated(
    spark, warehouse, medium_data
):
    rows = churn.churn_scores(spark, medium_data, warehouse).collect()
    reference_sql = f"""
        SELECT customer_id,
               DATE '{CUTOFF_DATE}' - max(sale_day) FILTER (sale_day < '{CUTOFF_DATE}') AS days,
               NOT bool_or(sale_day - DATE '{CUTOFF_DATE}' BETWEEN 0 AND 27)
        FROM dated_sales GROUP BY customer_id HAVING days IS NOT NULL
    """
    assert bag((*row[:2], row.churned) for row in rows) == bag(
        select(medium_data, reference_sql)
    )

    _, recency, probability, churned = zip(*rows)
    assert 0 <= min(probability) and max(probability) <= 1
    auc, baseline_auc = (
        area_under_roc(scores, churned) for scores in (probability, recency)
    )
    assert auc >= baseline_auc - 0.05
    assert get_score_and_baseline(warehouse) == pytest.approx((auc, baseline_auc))
    assert np.mean(probability) == pytest.approx(np.mean(churned), abs=0.15)

    train_df = read_sales(spark, medium_data).filter(F.col("sale_day") < CUTOFF_DATE)
    train_only_rows = churn.score_churn(train_df, CUTOFF_DATE).collect()
    assert_same_rows([row[:3] for row in train_only_rows], [row[:3] for row in rows])


def test_segments_are_compact_and_centroids_are_stored(spark, warehouse, medium_data):
    line_counts = Counter(
        select(medium_data, "SELECT customer_id, product_aisle FROM sales")
    )
    aisle_names = sorted({aisle for _, aisle in line_counts})
    rows = segments.customer_segments(spark, medium_data, warehouse).collect()
    assert sorted(row.customer_id for row in rows) == sorted(
        {customer for customer, _ in line_counts}
    )

    profiles = np.array(
        [
            [line_counts[row[0], name] / row.line_count for name in aisle_names]
            for row in rows
        ]
    )
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([profiles[labels == segment].mean(0) for segment in range(5)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert (assigned_distances <= distances.min(1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.8 * ((profiles - profiles.mean(0)) ** 2).sum()
    for row in warehouse.scan("gold", "segment_centres").collect():
        assert row.share == pytest.approx(
            centroids[row.segment, aisle_names.index(row.aisle)]
        )


def test_identical_profiles_share_segment_with_fewer_profiles_than_clusters(spark):
    lines = [
        line(customer_id=1),
        *[line(customer_id=2)] * 3,
        line(customer_id=3, aisle=""),
    ]
    result = segments.segment_customers(
        to_sales(create_df(spark, "grocery_transactions", lines))
    )
    first, second, third = (row.segment for row in sorted(result.customers.collect()))
    assert first == second != third


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, warehouse, request, data
):
    data_dir = request.getfixturevalue(data)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, day in select(
        data_dir, "SELECT customer_id, product, sale_day FROM dated_sales"
    ):
        (train if day < CUTOFF_DATE else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    rows = recommendations.product_recommendations(spark, data_dir, warehouse).collect()
    rankings = defaultdict(dict)
    for customer, rank, product in rows:
        rankings[customer][rank] = product
    assert rankings.keys() <= train.keys()
    hits = baseline_hits = 0
    for customer, purchased in train.items():
        candidates = [product for product in popular if product not in purchased]
        recommended = set(rankings[customer].values())
        assert sorted(rankings[customer]) == list(range(1, len(candidates[:10]) + 1))
        assert len(recommended) == len(rankings[customer]) and recommended <= set(
            candidates
        )
        hits += len(recommended & holdout[customer])
        baseline_hits += len(set(candidates[:10]) & holdout[customer])
    assert hits > baseline_hits or len(train) < 300
    assert get_score_and_baseline(warehouse) == (hits, baseline_hits)


def test_aisle_imputation_accuracy_on_held_out_products(spark, warehouse, medium_data):
    rows = aisles.aisle_imputation(spark, medium_data, warehouse).collect()
    reference_sql = """
        SELECT name, first(aisle ORDER BY aisle IS NULL, n DESC, aisle), md5(name) < '4'
        FROM (SELECT lower(product_name) AS name, lower(aisle) AS aisle, count(*) AS n
              FROM raw_grocery_transactions WHERE product_name IS NOT NULL GROUP BY ALL)
        GROUP BY name
    """
    assert bag(row[:3] for row in rows) == bag(select(medium_data, reference_sql))
    train_labels = {row.known_aisle for row in rows if not row.held_out} - {None}
    assert {row.predicted_aisle for row in rows} <= train_labels
    holdout_rows = [row for row in rows if row.held_out and row.known_aisle is not None]
    assert len(holdout_rows) >= 50
    accuracy = np.mean([row.predicted_aisle == row.known_aisle for row in holdout_rows])
    assert accuracy >= 0.7
    assert get_score_and_baseline(warehouse)[0] == pytest.approx(accuracy)


def test_missing_aisles_are_looked_up_or_predicted_from_product_name(spark):
    labeled = [("whole milk", "Dairy"), ("red onions", "produce"), ("leeks", "produce")]
    unlabeled = [("Whole MILK", None), ("oat milk", None), ("???", None), (None, None)]
    lines = [
        line(product_name=name, aisle=aisle) for name, aisle in labeled + unlabeled
    ]
    imputed_df = aisles.impute_missing_aisles(
        create_df(spark, "grocery_transactions", lines)
    )
    assert bag(imputed_df.select("product_name", "aisle", "aisle_source")) == bag(
        [
            ("Whole MILK", "dairy", "known"),
            ("oat milk", "dairy", "predicted"),
            ("???", "produce", "predicted"),
        ]
    )
