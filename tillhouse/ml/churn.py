"""Predict customer churn."""

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import job
from tillhouse.ml.scorecard import report_score
from tillhouse.models.sales import read_sales
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A customer has churned if they make no purchases for this many days.
HORIZON_DAYS = 28


def score_churn(sales: DataFrame, cut_off: date) -> DataFrame:
    """Return the churn probability and actual label of each customer who bought before ``cut_off``.

    The model is trained on a snapshot from one horizon earlier, so all training labels are known
    by ``cut_off``.
    """
    visits = materialize(sales.select("customer_id", "sale_day").distinct(), "visits")
    train_df = materialize(
        _build_features_as_of(visits, cut_off - timedelta(days=HORIZON_DAYS)),
        "training",
    )
    return _build_features_as_of(visits, cut_off).select(
        "customer_id",
        "recency_days",
        _fit_logistic_regression(train_df).alias("churn_probability"),
        "churned",
    )


def area_under_roc(scores: DataFrame, score_col: str) -> float:
    """Return the ROC AUC of ``score_col`` as a churn predictor: 1 is perfect, 0.5 is random."""
    predictions = scores.select(
        F.col(score_col).cast("double").alias("rawPrediction"),
        F.col("churned").cast("double").alias("label"),
    )
    return BinaryClassificationEvaluator().evaluate(predictions)


@job
def churn_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cut_off: date = date(2025, 2, 24),
) -> DataFrame:
    """Score each customer's risk of making no purchases in the four weeks from ``cut_off``.

    Records ROC AUC in the scorecard, with ranking by recency alone as the baseline.
    """
    scores = materialize(score_churn(read_sales(spark, data_dir), cut_off), "scores")
    aucs = (
        area_under_roc(scores, column)
        for column in ("churn_probability", "recency_days")
    )
    report_score(
        warehouse or Warehouse.scratch(spark), "churn_scores", "area_under_roc", *aucs
    )
    return scores


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``features``."""
    n_examples, n_churned = train_df.agg(F.count("*"), F.count_if("churned")).first()
    if n_churned in (0, n_examples):
        return F.lit((n_churned + 1) / (n_examples + 2))
    labelled_df = train_df.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("churned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1 / n_examples, maxIter=30, tol=1e-4).fit(
        labelled_df
    )
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_features_as_of(visits: DataFrame, cut_off: date) -> DataFrame:
    """Build each customer's features as of ``cut_off``, with the churn label for the next horizon.

    Only recent visits are counted, so that the features don't drift as the history grows.
    """
    days_ago = F.datediff(F.lit(cut_off), "sale_day")
    recency = F.min(F.when(days_ago > 0, days_ago))
    visit_counts = (F.count_if(days_ago.between(1, n * HORIZON_DAYS)) for n in (1, 2))
    return (
        visits.filter(days_ago > -HORIZON_DAYS)
        .groupBy("customer_id")
        .agg(
            recency.alias("recency_days"),
            F.array(*map(F.log1p, (recency, *visit_counts))).alias("features"),
            (F.min(days_ago) > 0).alias("churned"),
        )
        .filter(F.col("recency_days").isNotNull())
    )
