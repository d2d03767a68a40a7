"""The sales dashboard: four reports that are rolled up from the sales summary."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrently import run_concurrently
from tillhouse.functions.money import CENTS_TYPE, mean_cents, safe_divide
from tillhouse.jobs import job
from tillhouse.models.summary import read_summary
from tillhouse.sources.warehouse import Warehouse

# Totals that must match across all datasets that include them.
_CONTROL_TOTALS = {
    "total_transactions": "bigint",
    "total_revenue": CENTS_TYPE,
    "net_revenue": CENTS_TYPE,
}


def daily_revenue(summary: DataFrame) -> DataFrame:
    """Aggregate gross and net revenue by day, store and product, across aisles."""
    return summary.groupBy("transaction_date", "store_name", "product_name").agg(
        *_sums("total_revenue", "net_revenue")
    )


def discount_impact(summary: DataFrame) -> DataFrame:
    """Aggregate discounts by store and aisle, with their share of gross revenue."""
    return (
        summary.groupBy("store_name", "product_aisle")
        .agg(*_sums("total_revenue", "total_discount"))
        .withColumn("discount_share", safe_divide("total_discount", "total_revenue"))
    )


def loyalty_points(summary: DataFrame) -> DataFrame:
    """Aggregate lines sold and loyalty points earned by product and aisle."""
    return summary.groupBy("product_name", "product_aisle").agg(
        *_sums("total_transactions", "total_loyalty_pts")
    )


def basket_trend(summary: DataFrame) -> DataFrame:
    """Compute the mean line value per day from sums, to avoid averaging averages."""
    return (
        summary.groupBy("transaction_date")
        .agg(*_sums("total_transactions", "net_revenue"))
        .withColumn("avg_basket_value", mean_cents("net_revenue", "total_transactions"))
    )


def publish_dashboard(warehouse: Warehouse, summary: DataFrame) -> DataFrame:
    """Write the summary and its reports as gold tables, and return row counts and control totals.

    The summary is materialized once and all reports read that copy, so they are consistent.
    """
    summary = warehouse.table("gold", "dashboard_sales_summary").replace(summary)
    reports = {
        "dashboard_daily_revenue": daily_revenue(summary),
        "dashboard_discount_impact": discount_impact(summary),
        "dashboard_loyalty_points": loyalty_points(summary),
        "dashboard_basket_trend": basket_trend(summary),
    }
    writes = [
        partial(warehouse.table("gold", name).replace, df)
        for name, df in reports.items()
    ]
    published = dict(
        zip(reports, run_concurrently(warehouse.spark, writes), strict=True)
    )
    published["dashboard_sales_summary"] = summary
    return reduce(
        DataFrame.unionByName, (_listing(*item) for item in published.items())
    )


@job
def report_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue by store and product."""
    return daily_revenue(read_summary(spark, data_dir))


@job
def report_discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discounts as a share of gross revenue by store and aisle."""
    return discount_impact(read_summary(spark, data_dir))


@job
def report_loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loyalty points earned per product."""
    return loyalty_points(read_summary(spark, data_dir))


@job
def report_basket_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily trend in average line value."""
    return basket_trend(read_summary(spark, data_dir))


@job
def dashboard_extract(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the dashboard's five datasets, and list their row counts and control totals."""
    return publish_dashboard(
        warehouse or Warehouse.scratch(spark), read_summary(spark, data_dir)
    )


def _sums(*metrics: str) -> list[Column]:
    return [F.sum(metric).alias(metric) for metric in metrics]


def _listing(name: str, df: DataFrame) -> DataFrame:
    totals = (
        (F.sum(metric) if metric in df.columns else F.lit(None))
        .cast(dtype)
        .alias(metric)
        for metric, dtype in _CONTROL_TOTALS.items()
    )
    return df.agg(
        F.lit(name).alias("data_set"), F.count("*").alias("row_count"), *totals
    )
