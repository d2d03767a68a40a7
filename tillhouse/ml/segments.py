"""Segment customers by the distribution of their purchases across aisles."""

from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.concurrently import run_concurrently
from tillhouse.jobs import job
from tillhouse.models.sales import read_sales, totals_by
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import number_rows
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


class Segments(NamedTuple):
    """Customer segment assignments and segment centroids (the mean ``share`` of each aisle)."""

    customers: DataFrame
    centres: DataFrame


def segment_customers(
    sales: DataFrame, n_clusters: int = 5, n_init: int = 4
) -> Segments:
    """Cluster customers with k-means on each aisle's share of their line items.

    A single initialization can waste a cluster on a few outliers, so the lowest-cost model of
    ``n_init`` runs is used.
    """
    aisle_totals = materialize(
        totals_by(sales, ["customer_id", "aisle"]), "aisle-mixes"
    )
    aisles = number_rows(aisle_totals.select("aisle").distinct(), ["aisle"], "aisle_no")
    aisle_count = aisles.count()
    # The collected list has at most one entry per aisle, regardless of the customer's line count.
    profiles = (
        lookup(aisle_totals, aisles, ["aisle"])
        .groupBy("customer_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sort_array(F.collect_list(F.struct("aisle_no", "line_count"))).alias(
                "mix"
            ),
        )
    )
    shares = F.transform("mix.line_count", lambda count: count / F.col("line_count"))
    features = _sparse_vector(aisle_count + 1, F.col("mix.aisle_no"), shares)
    profiles = materialize(profiles.withColumn("features", features), "profiles")

    if aisle_count:
        estimators = (
            KMeans(
                k=n_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
            )
            for seed in range(n_init)
        )
        models = run_concurrently(
            sales.sparkSession, [partial(kmeans.fit, profiles) for kmeans in estimators]
        )
        segmented = min(models, key=lambda model: model.summary.trainingCost).transform(
            profiles
        )
    else:
        segmented = profiles.withColumn("segment", F.lit(None).cast("int"))

    segment_sizes = segmented.groupBy("segment").agg(
        F.count("*").alias("customer_count")
    )
    centroids = (
        segmented.select(
            "segment", F.col("line_count").alias("all_lines"), F.inline("mix")
        )
        .groupBy("segment", "aisle_no")
        .agg(F.sum(F.col("line_count") / F.col("all_lines")).alias("shares"))
        .join(segment_sizes, "segment")
        .join(aisles, "aisle_no")
        .select(
            "segment",
            "customer_count",
            "aisle",
            F.expr("shares / customer_count AS share"),
        )
    )
    return Segments(segmented.select("customer_id", "line_count", "segment"), centroids)


@job
def customer_segments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster customers into five segments by aisle mix and store the segment centroids."""
    warehouse = warehouse or Warehouse.scratch(spark)
    segments = segment_customers(read_sales(spark, data_dir, dated=False))
    warehouse.table("gold", "segment_centres").replace(segments.centres)
    return segments.customers


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via a JSON round trip, since Spark has no SQL function for it."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items()))
    vector_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
