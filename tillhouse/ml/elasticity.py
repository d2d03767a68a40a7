"""Estimate the price elasticity of demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import standardize_names
from tillhouse.jobs import job
from tillhouse.models.sales import read_sales


def fit_elasticities(sales: DataFrame, min_line_count: int = 20) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price for each product.

    All products are fitted in one aggregation. Those with constant price or quantity are excluded.
    """
    quantity = F.col("quantity")
    price = F.col("unit_price")
    log_quantity = F.ln(quantity)
    log_price = F.ln(price)
    return (
        standardize_names(sales.filter((quantity > 0) & (price > 0)))
        .groupBy("product_name")
        .agg(
            F.count("*").alias("line_count"),
            F.regr_slope(log_quantity, log_price).alias("elasticity"),
            F.regr_intercept(log_quantity, log_price).alias("intercept"),
            F.regr_r2(log_quantity, log_price).alias("r_squared"),
            ((F.min(price) < F.max(price)) & (F.min(quantity) < F.max(quantity))).alias(
                "varies"
            ),
        )
        .filter(F.col("varies") & (F.col("line_count") >= min_line_count))
        .drop("varies")
    )


@job
def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's percentage change in quantity per one percent change in price."""
    return fit_elasticities(read_sales(spark, data_dir, dated=False))
