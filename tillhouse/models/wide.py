"""The star schema denormalized into one wide table, for tools that don't support joins."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrently import run_concurrently
from tillhouse.functions.text import standardize_names
from tillhouse.jobs import job
from tillhouse.models.dimensions import customers_of, products_of
from tillhouse.models.lines import current_lines
from tillhouse.models.staging import read_staged
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize, scratch_folder


def build_wide_facts(staged: DataFrame) -> DataFrame:
    """Return the current lines enriched with their customer, store and product attributes."""
    points = customers_of(staged).select(
        "customer_id", F.col("loyalty_points").alias("customer_points")
    )
    prices = products_of(staged).drop("product_key")
    points, prices = run_concurrently(
        staged.sparkSession,
        [partial(materialize, df, "dimension") for df in (points, prices)],
    )
    wide = standardize_names(current_lines(staged))
    wide = lookup(wide, points, ["customer_id"], keyed_like=staged)
    wide = lookup(
        wide, prices, ["product_name", "aisle"], keyed_like=standardize_names(staged)
    )
    return wide.select(
        "customer_id",
        "store_name",
        "product_name",
        F.col("aisle").alias("product_aisle"),
        "transaction_date",
        "quantity",
        "unit_price",
        "final_amount",
        "avg_unit_price",
        "customer_points",
    )


@job
def join_star(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the current facts as a wide Parquet table to ``export_dir``, which must not exist."""
    export_dir = export_dir or scratch_folder(spark, "export")
    wide = build_wide_facts(read_staged(spark, data_dir))
    wide.write.parquet(export_dir)
    return spark.read.schema(wide.schema).parquet(export_dir)
