"""Market basket analysis. A basket is the set of title-cased products on one receipt."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.memberships import Memberships, build_memberships
from tillhouse.functions.money import safe_divide
from tillhouse.jobs import job
from tillhouse.models.sales import read_sales
from tillhouse.operators.itemsets import frequent_sets
from tillhouse.operators.pagerank import shared_group_pagerank
from tillhouse.operators.pairs import count_shared_groups


def build_baskets(sales_df: DataFrame) -> Memberships:
    return build_memberships(sales_df, "transaction_id", "product_name")


def compute_product_affinities(baskets: Memberships, min_baskets: int = 5) -> DataFrame:
    """Return lift and two-way confidence for product pairs in at least ``min_baskets`` baskets."""
    product_counts_df = (
        baskets.rows.groupBy("member").count().join(baskets.names, "member")
    )
    confidence = safe_divide("shared", "count_a")
    return (
        count_shared_groups(baskets.rows, min_baskets)
        .join(product_counts_df.toDF("a", "count_a", "product_a"), "a")
        .join(product_counts_df.toDF("b", "count_b", "product_b"), "b")
        .select(
            "product_a",
            "product_b",
            F.col("shared").alias("pair_count"),
            confidence.alias("confidence_ab"),
            safe_divide("shared", "count_b").alias("confidence_ba"),
            (confidence / safe_divide("count_b", F.lit(_count_baskets(baskets)))).alias(
                "lift"
            ),
        )
    )


def find_frequent_itemsets(
    baskets: Memberships,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 1000),
    max_size: int = 5,
) -> DataFrame:
    """Return itemsets that meet both ``min_baskets`` (a count) and ``min_support`` (a fraction)."""
    basket_count = _count_baskets(baskets)
    threshold = max(min_baskets, math.ceil(basket_count * min_support))
    return (
        frequent_sets(baskets.rows, threshold, max_size)
        .withColumn("member", F.explode("members"))
        .join(baskets.names, "member")
        .groupBy("members", "count")
        .agg(F.sort_array(F.collect_list("name")).alias("products"))
        .select(
            "products",
            F.array_size("products").alias("set_size"),
            F.col("count").alias("basket_count"),
            safe_divide("count", F.lit(basket_count)).alias("support"),
        )
    )


def compute_product_pagerank(baskets: Memberships) -> DataFrame:
    """Compute PageRank on the co-purchase graph, weighting edges by shared basket count."""
    ranks_df = shared_group_pagerank(baskets.rows).join(baskets.names, "member")
    return ranks_df.select(
        F.col("name").alias("product_name"), "neighbour_count", "score"
    )


@job
def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are bought together, with their confidence and lift."""
    return compute_product_affinities(
        build_baskets(read_sales(spark, data_dir, dated=False))
    )


@job
def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of up to five products that are frequently bought together."""
    return find_frequent_itemsets(
        build_baskets(read_sales(spark, data_dir, dated=False))
    )


@job
def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank centrality in the co-purchase graph."""
    return compute_product_pagerank(
        build_baskets(read_sales(spark, data_dir, dated=False))
    )


def _count_baskets(baskets: Memberships) -> int:
    return baskets.rows.select("group").distinct().count()
