"""Recommend products that a customer has not purchased yet."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import standardize_names
from tillhouse.jobs import job
from tillhouse.ml.scorecard import report_score
from tillhouse.models.sales import read_sales
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import number_rows
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Prior strength: at this many products, a customer's aisle affinity has equal weight to the global.
AFFINITY_PRIOR_PRODUCTS = 10


class Recommender:
    """Scores products by popularity (buyer count) times the customer's aisle affinity.

    Ranking depends only on popularity within an aisle, and across the aisles a customer has never
    purchased from. Candidates can therefore be limited to the top N products in each of the
    customer's aisles and in the full catalogue, with N increased by one for each product already
    purchased. Scoring only these candidates gives the same result as scoring the full catalogue.
    """

    def __init__(self, sales: DataFrame) -> None:
        purchases = (
            standardize_names(sales)
            .groupBy("customer_id", "product_name")
            .agg(F.max("aisle").alias("aisle"))
        )
        purchases = materialize(purchases, "purchases")
        self._products = _rank_products(purchases)
        indexed_purchases = lookup(
            purchases.drop("aisle"), self._products, ["product_name"]
        )
        self._bought = indexed_purchases.select("customer_id", "product_no", "aisle")

    def recommend(self, top_n: int = 10) -> DataFrame:
        """Return each customer's ``top_n`` unpurchased products, ranked from 1 in ``pick_no``."""
        aisle_counts = self._bought.groupBy("customer_id", "aisle").agg(
            F.count("*").alias("owned")
        )
        candidate_rank = F.explode(F.sequence(F.lit(1), F.col("owned") + top_n))
        affinity = 1 + F.col("owned") / (AFFINITY_PRIOR_PRODUCTS * F.col("aisle_share"))
        aisle_candidates = lookup(
            aisle_counts.withColumn("aisle_rank", candidate_rank),
            self._products,
            ["aisle", "aisle_rank"],
        ).select(
            "customer_id", "product_no", (F.col("buyers") * affinity).alias("score")
        )
        return self._best(aisle_candidates.unionByName(self._leaders(top_n)), top_n)

    def most_popular(self, top_n: int = 10) -> DataFrame:
        """Return the popularity baseline: each customer's unpurchased products by buyer count."""
        return self._best(self._leaders(top_n), top_n)

    def _leaders(self, top_n: int) -> DataFrame:
        candidate_rank = F.explode(F.sequence(F.lit(1), F.col("count") + top_n))
        candidates = (
            self._bought.groupBy("customer_id")
            .count()
            .withColumn("product_no", candidate_rank)
        )
        return lookup(candidates, self._products, ["product_no"]).select(
            "customer_id", "product_no", F.col("buyers").alias("score")
        )

    def _best(self, candidates: DataFrame, top_n: int) -> DataFrame:
        purchases = self._bought.select(
            "customer_id", "product_no", F.lit(True).alias("owned")
        )
        rank_window = Window.partitionBy("customer_id").orderBy(
            F.desc("score"), "product_no"
        )
        recommendations = (
            candidates.unionByName(purchases, allowMissingColumns=True)
            .groupBy("customer_id", "product_no")
            .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
            .filter(F.col("owned").isNull())
            .withColumn("pick_no", F.row_number().over(rank_window))
            .filter(F.col("pick_no") <= top_n)
        )
        enriched = lookup(
            recommendations, self._products, ["product_no"], keyed_like=self._bought
        )
        return enriched.select("customer_id", "pick_no", "product_name")


def count_hits(recommendations: DataFrame, holdout_sales: DataFrame) -> int:
    """Count the recommendations that the customer purchased in ``holdout_sales``."""
    purchases = standardize_names(
        holdout_sales.select("customer_id", "product_name").distinct()
    )
    return recommendations.join(
        purchases, ["customer_id", "product_name"], "left_semi"
    ).count()


@job
def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cut_off: date = date(2025, 2, 24),
) -> DataFrame:
    """Recommend ten unpurchased products per customer, using only sales before ``cut_off``.

    Records how many were later purchased in the scorecard, against a popularity baseline.
    """
    sales = read_sales(spark, data_dir)
    recommender = Recommender(sales.filter(F.col("sale_day") < cut_off))
    recommendations = materialize(recommender.recommend(), "picks")
    holdout_sales = sales.filter(F.col("sale_day") >= cut_off)
    hits = (
        count_hits(df, holdout_sales)
        for df in (recommendations, recommender.most_popular())
    )
    report_score(
        warehouse or Warehouse.scratch(spark), "product_recommendations", "hits", *hits
    )
    return recommendations


def _rank_products(purchases: DataFrame) -> DataFrame:
    """Rank products by buyer count, both overall and within each product's most frequent aisle."""
    most_frequent_aisle = F.max(F.struct("count", "aisle"))["aisle"]
    products = (
        purchases.groupBy("product_name", "aisle")
        .count()
        .groupBy("product_name")
        .agg(F.sum("count").alias("buyers"), most_frequent_aisle.alias("aisle"))
    )
    products = number_rows(products, [F.desc("buyers"), "product_name"], "product_no")
    products = number_rows(products, ["aisle", "product_no"], "shelf_no")
    aisle_stats = products.groupBy("aisle").agg(
        F.min("shelf_no").alias("aisle_start"),
        (F.sum("buyers") / max(purchases.count(), 1)).alias("aisle_share"),
    )
    ranked = lookup(products, aisle_stats, ["aisle"]).withColumn(
        "aisle_rank", F.col("shelf_no") - F.col("aisle_start") + 1
    )
    return materialize(ranked.drop("shelf_no", "aisle_start"), "products")
