"""Store performance reports. Window functions run at daily or weekly grain, never at line grain."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import cents, cents_or_zero, mean_cents, safe_divide
from tillhouse.functions.text import standardize_names
from tillhouse.functions.times import date_sequence, month_start
from tillhouse.jobs import job
from tillhouse.models.sales import read_sales, revenue_by, totals_by
from tillhouse.operators.quantiles import percentile, with_cumulative_counts


def cube(sales: DataFrame) -> DataFrame:
    """Build a store, aisle and month cube of line counts, exact distinct customers and revenue."""
    per_customer = sales.groupBy(
        "store_name",
        "aisle",
        month_start("sale_day").alias("month_start"),
        "customer_id",
    ).agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    return (
        standardize_names(per_customer)
        .cube("store_name", "aisle", "month_start")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            cents(F.sum("amount")).alias("net_revenue"),
        )
    )


def top_products(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue for each store and week."""
    rank_window = Window.partitionBy("store_name", "week_start").orderBy(
        F.desc("net_revenue"), "product_name"
    )
    return (
        revenue_by(sales, "store_name", "week_start", "product_name")
        .withColumn("revenue_rank", F.row_number().over(rank_window))
        .filter(F.col("revenue_rank") <= top_n)
        .select(
            "store_name",
            "week_start",
            "revenue_rank",
            "product_name",
            "line_count",
            "net_revenue",
        )
    )


def revenue_trend(sales: DataFrame) -> DataFrame:
    """Return zero-filled daily revenue from each store's first to last sale, with rolling totals."""
    day_window = Window.partitionBy("store_name").orderBy("sale_day")
    fill_end = F.coalesce(
        F.date_sub(F.lead("sale_day").over(day_window), 1), "sale_day"
    )
    revenue = cents_or_zero(F.when(F.col("days_on") == 0, F.col("net_revenue")))
    daily_series = (
        revenue_by(sales, "store_name", "sale_day")
        .withColumn("until", fill_end)
        .select(
            "store_name",
            "net_revenue",
            F.posexplode(date_sequence("sale_day", "until")).alias(
                "days_on", "sale_day"
            ),
        )
        .select("store_name", "sale_day", revenue.alias("net_revenue"))
    )
    month_window = Window.partitionBy("store_name", month_start("sale_day")).orderBy(
        "sale_day"
    )
    return daily_series.withColumns(
        {
            "revenue_7d": F.sum("net_revenue").over(day_window.rowsBetween(-6, 0)),
            "revenue_28d": F.sum("net_revenue").over(day_window.rowsBetween(-27, 0)),
            "month_to_date": F.sum("net_revenue").over(month_window),
        }
    )


def weekly_growth(sales: DataFrame) -> DataFrame:
    """Compute each aisle's revenue growth over the previous calendar week and its store share."""
    prev_week_window = (
        Window.partitionBy("store_name", "aisle")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    store_window = Window.partitionBy("store_name", "week_start")
    return (
        revenue_by(sales, "store_name", "aisle", "week_start")
        .drop("line_count")
        .withColumn(
            "previous_revenue",
            cents_or_zero(F.sum("net_revenue").over(prev_week_window)),
        )
        .withColumn("growth", safe_divide("net_revenue", "previous_revenue") - 1)
        .withColumn(
            "store_share",
            safe_divide("net_revenue", F.sum("net_revenue").over(store_window)),
        )
    )


def hourly_traffic(sales: DataFrame) -> DataFrame:
    """Count lines and receipts by store, weekday and hour, with average receipts per open day."""
    weekday_no = (F.weekday("sale_day") + 1).alias("weekday_no")
    hourly_counts = (
        standardize_names(sales)
        .groupBy("store_name", weekday_no, F.hour("transaction_date").alias("hour_no"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("transaction_id").alias("receipt_count"),
        )
    )
    open_days = (
        totals_by(sales, ["store_name", "sale_day"])
        .groupBy("store_name", weekday_no)
        .agg(F.count("*").alias("open_days"))
    )
    return hourly_counts.join(open_days, ["store_name", "weekday_no"]).withColumn(
        "receipts_per_day", safe_divide("receipt_count", "open_days")
    )


def basket_sizes(sales: DataFrame) -> DataFrame:
    """Compute basket count, size and value by store and day.

    Rounding preserves order, so the exact median can be read from a histogram rounded to cents.
    """
    group_cols = ["store_name", "sale_day"]
    histogram = (
        standardize_names(sales.filter(F.col("transaction_id").isNotNull()))
        .groupBy(*group_cols, "transaction_id")
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
        .groupBy(*group_cols, cents("amount").alias("value"))
        .agg(
            F.count("*").alias("baskets"),
            F.sum("lines").alias("lines"),
            F.sum("amount").alias("amount"),
        )
    )
    return (
        with_cumulative_counts(histogram, group_cols, "value", "baskets")
        .groupBy(*group_cols)
        .agg(
            F.sum("baskets").alias("basket_count"),
            safe_divide(F.sum("lines"), F.sum("baskets")).alias("avg_lines"),
            mean_cents("sum(amount)", "sum(baskets)").alias("avg_value"),
            percentile("value", 50).alias("median_value"),
            F.max("value").alias("max_value"),
        )
    )


def daily_anomalies(
    sales: DataFrame, mad_threshold: int = 5, min_samples: int = 5
) -> DataFrame:
    """Flag daily revenue outliers by median absolute deviation (MAD) per store and weekday."""
    window = Window.partitionBy("store_name", "weekday")
    # In integer cents the medians are multiples of 0.25, which doubles represent exactly.
    revenue_cents = (F.col("net_revenue") * 100).cast("double")
    abs_deviation = F.abs(revenue_cents - F.col("usual"))
    mad = F.col("spread")
    is_anomaly = (
        (F.col("peers") >= min_samples)
        & (mad > 0)
        & (abs_deviation > mad_threshold * mad)
    )
    return (
        revenue_by(sales, "store_name", "sale_day")
        .withColumn("weekday", F.weekday("sale_day"))
        .withColumns(
            {
                "usual": F.median(revenue_cents).over(window),
                "peers": F.count("*").over(window),
            }
        )
        .withColumn("spread", F.median(abs_deviation).over(window))
        .select(
            "store_name",
            "sale_day",
            "net_revenue",
            (F.col("usual") / 100).alias("usual_revenue"),
            (mad / 100).alias("usual_deviation"),
            is_anomaly.alias("is_anomaly"),
        )
    )


@job
def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the sales cube by store, aisle and month; null marks a rolled-up dimension."""
    return cube(read_sales(spark, data_dir))


@job
def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten products by revenue for each store and week."""
    return top_products(read_sales(spark, data_dir))


@job
def store_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's gap-filled daily revenue, with 7-day, 28-day and month-to-date totals."""
    return revenue_trend(read_sales(spark, data_dir))


@job
def aisle_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each aisle's week-over-week growth and share of store revenue."""
    return weekly_growth(read_sales(spark, data_dir))


@job
def store_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's traffic by weekday and hour, for shift planning."""
    return hourly_traffic(read_sales(spark, data_dir))


@job
def basket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report basket-level metrics by store and day; the sales summary only has line-level ones."""
    return basket_sizes(read_sales(spark, data_dir))


@job
def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a store's revenue is unusually high or low for that weekday."""
    return daily_anomalies(read_sales(spark, data_dir))
