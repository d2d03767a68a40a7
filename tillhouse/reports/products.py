"""Product performance reports. Window functions run at daily grain, never at line grain."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE, cents_or_zero, safe_divide
from tillhouse.functions.text import standardize_names
from tillhouse.jobs import job
from tillhouse.models.sales import read_sales, revenue_by, totals_by
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.quantiles import median, with_cumulative_counts

# Cumulative revenue limits (%). A product gets the first class not filled by higher-ranked ones.
ABC_LIMITS = {"A": 80, "B": 95}

_STORE_PRODUCT_KEY = ("store_name", "product_name")


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products by revenue and classify each by the revenue share of those ranked above it."""
    ranked = number_rows(
        revenue_by(sales, "product_name", "aisle").drop("line_count"),
        [F.desc("net_revenue"), "product_name", "aisle"],
        "revenue_rank",
        reached="net_revenue",
    )
    revenue_above = F.col("reached") - F.col("net_revenue")
    total = F.col("total")
    classes = (
        F.when(revenue_above * 100 < total * limit, name)
        for name, limit in ABC_LIMITS.items()
    )
    return (
        ranked.withColumn("total", ranked.agg(F.sum("net_revenue")).scalar())
        .withColumn("cumulative_share", safe_divide("reached", total))
        .withColumn("abc_class", F.coalesce(*classes, F.lit("C")))
        .drop("reached", "total")
    )


def price_periods(sales: DataFrame) -> DataFrame:
    """Group consecutive selling days with the same modal price into periods per store and product."""
    priced = sales.filter(F.col("unit_price").isNotNull()).withColumn(
        "unit_price", F.col("unit_price").cast(MONEY_TYPE)
    )
    modal_price = F.min(F.struct(-F.col("count"), "unit_price"))["unit_price"]
    daily_prices = (
        standardize_names(priced)
        .groupBy(*_STORE_PRODUCT_KEY, "sale_day", "unit_price")
        .count()
        .groupBy(*_STORE_PRODUCT_KEY, "sale_day")
        .agg(modal_price.alias("unit_price"))
    )
    store_product_window = Window.partitionBy(*_STORE_PRODUCT_KEY)
    day_window = store_product_window.orderBy("sale_day")
    price_changes = daily_prices.withColumns(
        {
            "previous_price": F.lag("unit_price").over(day_window),
            "days_left": F.count("*").over(store_product_window)
            - F.row_number().over(day_window)
            + 1,
        }
    ).filter(~F.col("unit_price").eqNullSafe(F.col("previous_price")))
    return price_changes.select(
        *_STORE_PRODUCT_KEY,
        F.col("sale_day").alias("valid_from"),
        F.lead("sale_day").over(day_window).alias("valid_to"),
        "unit_price",
        "previous_price",
        (F.col("days_left") - F.lead("days_left", default=0).over(day_window)).alias(
            "selling_days"
        ),
    )


def lift_from_discounts(sales: DataFrame) -> DataFrame:
    """Compare each product's mean discounted and full-price line quantity, with discount cost."""
    is_discounted = F.coalesce(F.col("discount_amount") > 0, F.lit(False))
    totals = totals_by(
        sales.filter(F.col("quantity") > 0),
        ["product_name"],
        discounted_lines=is_discounted.cast("bigint"),
        plain_lines=(~is_discounted).cast("bigint"),
        discounted_units=F.when(is_discounted, F.col("quantity")),
        plain_units=F.when(~is_discounted, F.col("quantity")),
        discounts=F.when(is_discounted, F.col("discount_amount").cast(MONEY_TYPE)),
    )
    avg_discounted_qty = safe_divide("discounted_units", "discounted_lines")
    avg_full_price_qty = safe_divide("plain_units", "plain_lines")
    return totals.select(
        "product_name",
        "discounted_lines",
        "plain_lines",
        avg_discounted_qty.alias("discounted_quantity"),
        avg_full_price_qty.alias("plain_quantity"),
        safe_divide(avg_discounted_qty, avg_full_price_qty).alias("lift"),
        cents_or_zero("discounts").alias("discount_cost"),
    )


def sales_gaps(
    sales: DataFrame,
    min_days: int = 3,
    min_expected_lines: int = 3,
    lookback_days: int = 28,
) -> DataFrame:
    """Find gaps between selling days where sales were expected given the trailing sales rate."""
    day_window = Window.partitionBy(*_STORE_PRODUCT_KEY).orderBy(
        F.unix_date("sale_day")
    )
    next_day = F.lead("sale_day").over(day_window)
    gaps = totals_by(sales, [*_STORE_PRODUCT_KEY, "sale_day"]).select(
        *_STORE_PRODUCT_KEY,
        F.date_add("sale_day", 1).alias("gap_start"),
        F.date_sub(next_day, 1).alias("gap_end"),
        (F.datediff(next_day, "sale_day") - 1).alias("gap_days"),
        F.sum("line_count")
        .over(day_window.rangeBetween(1 - lookback_days, 0))
        .alias("lines_before"),
    )
    return gaps.withColumn(
        "expected_lines", F.col("lines_before") * F.col("gap_days") / lookback_days
    ).filter(
        (F.col("gap_days") >= min_days)
        & (F.col("expected_lines") >= min_expected_lines)
    )


def repurchases(sales: DataFrame) -> DataFrame:
    """Compute repeat buyer counts and days between purchases for each product."""
    day_window = Window.partitionBy("product_name", "customer_id").orderBy("sale_day")
    purchase_no = F.col("purchase_no")
    gap_days = F.col("gap")
    gap_count = F.col("gaps")
    histogram = (
        standardize_names(sales.select("product_name", "customer_id", "sale_day"))
        .distinct()
        .withColumns(
            {
                "purchase_no": F.row_number().over(day_window),
                "gap": F.datediff("sale_day", F.lag("sale_day").over(day_window)),
            }
        )
        .groupBy("product_name", "gap")
        .agg(
            F.count_if(purchase_no == 1).alias("first"),
            F.count_if(purchase_no == 2).alias("second"),
            F.count(gap_days).alias("gaps"),
        )
    )
    return (
        with_cumulative_counts(histogram, ["product_name"], "gap", "gaps")
        .groupBy("product_name")
        .agg(
            F.sum("first").alias("buyer_count"),
            F.sum("second").alias("repeat_buyers"),
            F.sum(gap_count).alias("gap_count"),
            safe_divide(F.sum(gap_days * gap_count), F.sum(gap_count)).alias(
                "mean_gap"
            ),
            median("gap").alias("median_gap"),
        )
    )


@job
def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C, from the top revenue contributors to the long tail."""
    return abc_classes(read_sales(spark, data_dir, dated=False))


@job
def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each store's shelf price history from point-of-sale prices."""
    return price_periods(read_sales(spark, data_dir))


@job
def discount_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quantity lift and cost of discounts for each product."""
    return lift_from_discounts(read_sales(spark, data_dir, dated=False))


@job
def product_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable stock-outs: consecutive days without sales of a previously selling product."""
    return sales_gaps(read_sales(spark, data_dir))


@job
def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeat buyers and repurchase intervals for each product."""
    return repurchases(read_sales(spark, data_dir))
