"""Aggregate data quality monitors: freshness per store and null-rate drift per column."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.columns import SOURCE_COLUMNS
from tillhouse.functions.money import safe_divide
from tillhouse.jobs import job
from tillhouse.models.lines import with_sale_day
from tillhouse.models.sales import totals_by
from tillhouse.quality.deliveries import ON_TIME_DAYS
from tillhouse.sources.inputs import RAW_LOG, read_input


def check_freshness(
    raw: DataFrame, warn_after: int = ON_TIME_DAYS, fail_after: int = 7
) -> DataFrame:
    """Return how many days each store's latest sale lags the latest load, with a ``status``.

    ``longest_silence`` is the longest run of days with no rows between two of the store's loads.
    """
    store_lines = with_sale_day(raw.filter(F.col("store_name").isNotNull()))
    daily_totals = totals_by(store_lines, ["store_name", "ingestion_date", "sale_day"])
    store_window = Window.partitionBy("store_name").orderBy("ingestion_date")
    previous_date = F.lag("ingestion_date").over(store_window)
    stores = (
        daily_totals.withColumn(
            "silence", F.datediff("ingestion_date", previous_date) - 1
        )
        .groupBy("store_name")
        .agg(
            F.max("ingestion_date").alias("last_ingestion_date"),
            F.max("sale_day").alias("last_sale_day"),
            F.greatest(F.max("silence"), F.lit(0)).alias("longest_silence"),
        )
    )
    days_behind = F.col("days_behind")
    status = F.when(days_behind <= warn_after, "pass").when(
        days_behind <= fail_after, "warn"
    )
    latest_ingestion_date = raw.agg(F.max("ingestion_date")).scalar()
    stores = stores.withColumn(
        "days_behind", F.datediff(latest_ingestion_date, "last_sale_day")
    )
    return stores.withColumn("status", status.otherwise("fail"))


def detect_null_drift(
    raw: DataFrame, lookback_days: int = 28, factor: int = 3, min_nulls: int = 10
) -> DataFrame:
    """Compare each source column's null rate per ingestion day with its trailing baseline.

    Flags days with at least ``min_nulls`` nulls and a null rate above ``factor`` times the baseline.
    """
    null_counts = (
        F.count_if(F.col(name).isNull()).alias(name) for name in SOURCE_COLUMNS
    )
    daily_counts = (
        raw.groupBy("ingestion_date")
        .agg(F.count("*").alias("row_count"), *null_counts)
        .unpivot(["ingestion_date", "row_count"], None, "column_name", "null_count")
    )
    lookback_window = (
        Window.partitionBy("column_name")
        .orderBy(F.unix_date("ingestion_date"))
        .rangeBetween(-lookback_days, -1)
    )
    null_rate = safe_divide("null_count", "row_count")
    baseline = safe_divide(
        F.sum("null_count").over(lookback_window),
        F.sum("row_count").over(lookback_window),
    )
    has_drifted = (F.col("null_count") >= min_nulls) & (null_rate > factor * baseline)
    return daily_counts.select(
        "ingestion_date",
        "column_name",
        "row_count",
        "null_count",
        null_rate.alias("null_share"),
        baseline.alias("usual_share"),
        has_drifted.eqNullSafe(True).alias("has_drifted"),
    )


@job
def store_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stores' recent sales are missing from the raw log and downstream reports."""
    return check_freshness(read_input(spark, data_dir, RAW_LOG))


@job
def load_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ingestion days on which a column's null rate was well above its baseline."""
    return detect_null_drift(read_input(spark, data_dir, RAW_LOG))
