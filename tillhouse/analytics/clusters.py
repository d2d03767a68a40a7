"""Connected-component clustering of misspelled product names and of stores that share customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.memberships import build_memberships
from tillhouse.jobs import job
from tillhouse.models.sales import read_sales
from tillhouse.operators.components import connected_components
from tillhouse.operators.edits import find_one_edit_edges
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.pairs import count_shared_groups
from tillhouse.sources.inputs import RAW_LOG, read_input
from tillhouse.sources.scratch import materialize


def cluster_product_names(lines_df: DataFrame) -> DataFrame:
    """Cluster lower-cased product names by linking those at an edit distance of one.

    The most frequent name in each cluster is its canonical name.
    """
    names_df = (
        lines_df.filter(F.col("product_name").isNotNull())
        .groupBy(F.lower("product_name").alias("product_name"))
        .agg(F.count("*").alias("row_count"))
    )
    names_df = number_rows(names_df, [F.desc("row_count"), "product_name"], "name_no")
    return connected_components(
        names_df,
        find_one_edit_edges(names_df, "name_no", "product_name"),
        "name_no",
        canonical_name=F.min_by("product_name", "name_no"),
        cluster_size=F.count("*"),
    ).drop("name_no")


def cluster_stores_by_shared_customers(
    sales_df: DataFrame, min_shared: int = 3, min_jaccard_pct: int = 15
) -> DataFrame:
    """Cluster stores by customer overlap.

    Two stores are linked if they share at least ``min_shared`` customers and the Jaccard similarity
    of their customer sets is at least ``min_jaccard_pct`` percent.
    """
    visits = build_memberships(sales_df, "customer_id", "store_name")
    customer_counts_df = visits.rows.groupBy("member").agg(
        F.count("*").alias("customer_count")
    )
    customer_counts_df = materialize(customer_counts_df, "stores")
    union_count = F.col("count_a") + F.col("count_b") - F.col("shared")
    edges_df = (
        count_shared_groups(visits.rows, min_shared)
        .join(customer_counts_df.toDF("a", "count_a"), "a")
        .join(customer_counts_df.toDF("b", "count_b"), "b")
        .filter(F.col("shared") * 100 >= union_count * min_jaccard_pct)
    )
    edges_df = materialize(edges_df.select("a", "b"), "links")
    endpoints_df = edges_df.select(F.explode(F.array("a", "b")).alias("member"))
    stores_df = (
        customer_counts_df.join(visits.names, "member")
        .join(endpoints_df.groupBy("member").count(), "member", "left")
        .select(
            "member",
            F.col("name").alias("store_name"),
            "customer_count",
            F.coalesce("count", F.lit(0)).alias("link_count"),
        )
    )
    return connected_components(
        stores_df,
        edges_df,
        "member",
        catchment_name=F.min("store_name"),
        catchment_size=F.count("*"),
    ).drop("member")


@job
def product_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical name for every misspelled product name in the raw log."""
    return cluster_product_names(read_input(spark, data_dir, RAW_LOG))


@job
def store_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into catchment areas based on shared customers."""
    return cluster_stores_by_shared_customers(read_sales(spark, data_dir, dated=False))
