"""Intermediate results of each filter and join between the raw log and the fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import LINE_KEY
from tillhouse.functions.text import standardize_names
from tillhouse.jobs import job
from tillhouse.models.dimensions import (
    POINTS_ORDER,
    customers_of,
    products_of,
    stores_of,
)
from tillhouse.models.lines import is_valid, transaction_key
from tillhouse.models.members import with_dimension_members
from tillhouse.models.staging import read_staged, read_staged_sales
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.upsert import high_watermark, filter_after_watermark


@job
def named_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that feed both the store and product dimensions."""
    return read_staged(spark, data_dir).filter(
        "store_name IS NOT NULL AND product_name IS NOT NULL"
    )


@job
def rows_with_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows whose net amount is valid for the fact table."""
    return read_staged_sales(spark, data_dir)


@job
def fact_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's high watermark after a full load of the raw log."""
    return high_watermark(
        read_staged(spark, data_dir).filter(is_valid()), "ingestion_date"
    )


@job
def rows_after_watermark(
    spark: SparkSession, data_dir: str, loaded_before: date = date(2025, 3, 17)
) -> DataFrame:
    """Return the staged rows past the watermark of valid rows ingested before ``loaded_before``."""
    staged_df = read_staged(spark, data_dir)
    loaded_df = staged_df.filter(is_valid() & (F.col("ingestion_date") < loaded_before))
    return filter_after_watermark(staged_df, loaded_df, "ingestion_date")


@job
def latest_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest staged row, which supplies the dimension's loyalty points."""
    return latest_per_key(read_staged(spark, data_dir), ["customer_id"], POINTS_ORDER)


@job
def line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup from transaction key to natural key for every line item in the raw log."""
    lines_df = read_staged(spark, data_dir).select(*LINE_KEY).distinct()
    return lines_df.select(transaction_key().alias("transaction_key"), *LINE_KEY)


@job
def rows_with_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that match the customer dimension, with the surrogate key."""
    staged_df = read_staged(spark, data_dir)
    return _resolve_dimension_keys(staged_df, customers_of(staged_df), "customer")


@job
def rows_with_store_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that match the store dimension, with the surrogate key."""
    staged_df = read_staged(spark, data_dir)
    return _resolve_dimension_keys(staged_df, stores_of(staged_df), "store")


@job
def rows_with_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that match a product by name and aisle, with the surrogate key."""
    staged_df = read_staged(spark, data_dir)
    return _resolve_dimension_keys(staged_df, products_of(staged_df), "product")


def _resolve_dimension_keys(
    staged_df: DataFrame, dim_df: DataFrame, dim_name: str
) -> DataFrame:
    lines_df = staged_df.select(*LINE_KEY, "_ingested_at")
    keyed_df = with_dimension_members(lines_df, **{dim_name: dim_df}).select(
        f"{dim_name}.{dim_name}_key", *lines_df.columns
    )
    return standardize_names(keyed_df)
