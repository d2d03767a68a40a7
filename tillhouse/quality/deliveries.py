"""Raw log ingestion audits: load volumes, late-arriving lines and corrections.

A load is the set of rows with the same ``_ingested_at``. Rows are deduplicated by line and load
before any window function is applied, so a window partition has at most one row per load.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.columns import (
    INGESTION_ORDER,
    LINE_KEY,
    LINE_KEY_BY_TIME,
    MEASURE_COLUMNS,
)
from tillhouse.functions.money import MONEY_TYPE, cents, difference
from tillhouse.functions.text import concat_matching_names
from tillhouse.functions.times import to_utc_date
from tillhouse.jobs import job
from tillhouse.models.lines import is_valid, with_sale_day
from tillhouse.models.sales import totals_by
from tillhouse.models.staging import read_staged
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.quantiles import percentile, with_cumulative_counts
from tillhouse.sources.inputs import RAW_LOG, read_input
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

# The nightly load ingests the previous day's sales, so only a longer lag counts as late.
ON_TIME_DAYS = 1


def load_audit(raw: DataFrame) -> DataFrame:
    """Return each load's row count, cumulative row count, previous watermark and missed days."""
    loads = raw.groupBy("_ingested_at", "ingestion_date").agg(
        F.count("*").alias("rows_loaded")
    )
    loads = number_rows(loads, ["_ingested_at"], "load_no", total_rows="rows_loaded")
    previous = loads.select(
        (F.col("load_no") + 1).alias("load_no"),
        F.col("ingestion_date").alias("watermark_before"),
    )
    missed_days = F.greatest(
        F.datediff("ingestion_date", "watermark_before") - 1, F.lit(0)
    )
    return loads.join(previous, "load_no", "left").select(
        "_ingested_at",
        "ingestion_date",
        "rows_loaded",
        "total_rows",
        "watermark_before",
        missed_days.cast("bigint").alias("missed_days"),
    )


def find_skipped_lines(raw: DataFrame) -> DataFrame:
    """Return lines whose first load is skipped by a daily watermark, with their recovery time, if any.

    A daily watermark processes only the first load of each day that contains valid rows.
    """
    valid_lines = raw.filter(is_valid()).select(
        *LINE_KEY, "_ingested_at", "ingestion_date"
    )
    processed_loads = valid_lines.groupBy("ingestion_date").agg(
        F.min("_ingested_at").alias("taken_at")
    )
    ingested_at = F.col("_ingested_at")
    return (
        lookup(
            valid_lines, materialize(processed_loads, "taken-loads"), ["ingestion_date"]
        )
        .groupBy(*LINE_KEY)
        .agg(
            F.min(ingested_at).alias("skipped_at"),
            F.min(F.when(ingested_at == F.col("taken_at"), ingested_at)).alias(
                "recovered_at"
            ),
        )
        .filter(~F.col("skipped_at").eqNullSafe(F.col("recovered_at")))
    )


def compute_arrival_lags(raw: DataFrame) -> DataFrame:
    """Summarise the lag in days between each line's sale and its first load, per store."""
    lines = (
        raw.filter(
            F.col("store_name").isNotNull() & F.col("transaction_date").isNotNull()
        )
        .groupBy(*LINE_KEY)
        .agg(
            F.datediff(F.min("ingestion_date"), to_utc_date("transaction_date")).alias(
                "lag"
            )
        )
    )
    histogram = totals_by(lines, ["store_name", "lag"])
    late_lines = F.when(F.col("lag") > ON_TIME_DAYS, F.col("line_count")).otherwise(0)
    return (
        with_cumulative_counts(histogram, ["store_name"], "lag", "line_count")
        .groupBy("store_name")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum(late_lines).alias("late_count"),
            percentile("lag", 50).alias("median_lag"),
            percentile("lag", 99).alias("p99_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def build_change_feed(raw: DataFrame) -> DataFrame:
    """Build a CDC feed with an insert for each line's first load and an update for each change."""
    records = raw.select(*LINE_KEY, *INGESTION_ORDER)
    latest_per_load = latest_per_key(
        records, [*LINE_KEY_BY_TIME, "_ingested_at"], MEASURE_COLUMNS
    )
    line_window = Window.partitionBy(*LINE_KEY_BY_TIME).orderBy("_ingested_at")
    is_update = F.row_number().over(line_window) > 1
    changes = {
        name: ~F.col(name).eqNullSafe(F.lag(name).over(line_window))
        for name in MEASURE_COLUMNS
    }
    feed = latest_per_load.select(
        *LINE_KEY,
        "_ingested_at",
        F.when(is_update, "update").otherwise("insert").alias("change_type"),
        F.when(is_update, concat_matching_names(changes)).alias("changed_columns"),
        F.lag("final_amount").over(line_window).alias("old_final_amount"),
        F.col("final_amount").alias("new_final_amount"),
    ).filter(~F.col("changed_columns").eqNullSafe(""))
    version_no = F.row_number().over(line_window).cast("bigint").alias("version_no")
    return feed.select(*LINE_KEY, version_no, *feed.drop(*LINE_KEY).columns)


def compute_restatements(staged: DataFrame) -> DataFrame:
    """Return each sale day's fact count and revenue as of every ingestion day with rows for it.

    Uses a running sum of deltas between each line's successive records instead of rebuilding
    historical snapshots.
    """
    valid_lines = staged.filter(is_valid() & F.col("transaction_date").isNotNull())
    latest_per_day = latest_per_key(
        valid_lines, [*LINE_KEY_BY_TIME, "ingestion_date"], INGESTION_ORDER
    )
    line_window = Window.partitionBy(*LINE_KEY_BY_TIME).orderBy("ingestion_date")
    previous_amount = F.coalesce("replaced", F.lit(0).cast(MONEY_TYPE))
    deltas = (
        with_sale_day(latest_per_day)
        .withColumn("replaced", F.lag("final_amount").over(line_window))
        .groupBy("sale_day", "ingestion_date")
        .agg(
            F.count_if(F.col("replaced").isNull()).alias("new_facts"),
            F.sum(difference(F.col("final_amount"), previous_amount)).alias(
                "added_revenue"
            ),
        )
    )
    sale_day_window = Window.partitionBy("sale_day").orderBy("ingestion_date")
    return deltas.select(
        "sale_day",
        "ingestion_date",
        F.sum("new_facts").over(sale_day_window).alias("fact_count"),
        cents(F.sum("added_revenue").over(sale_day_window)).alias("net_revenue"),
    ).withColumn(
        "revenue_change",
        F.col("net_revenue") - F.lag("net_revenue").over(sale_day_window),
    )


@job
def load_row_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the load audit table, which shows low-volume and missed nightly loads."""
    warehouse = warehouse or Warehouse.scratch(spark)
    audit = load_audit(read_input(spark, data_dir, RAW_LOG))
    return warehouse.table("bronze", "load_audit").replace(audit)


@job
def watermark_missed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lines that reach the fact table late or never because the daily watermark skips their load."""
    return find_skipped_lines(read_input(spark, data_dir, RAW_LOG))


@job
def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving line counts and ingestion lag per store."""
    return compute_arrival_lags(read_input(spark, data_dir, RAW_LOG))


@job
def line_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw log's overlapping extracts into a change feed of line inserts and updates."""
    return build_change_feed(read_input(spark, data_dir, RAW_LOG))


@job
def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving and corrected lines restated each sale day's revenue."""
    return compute_restatements(read_staged(spark, data_dir))
