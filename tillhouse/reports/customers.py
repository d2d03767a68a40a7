"""Customer behavior reports. A store's house card may skew the data but is not excluded."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import CENTS_TYPE, cents, safe_divide
from tillhouse.jobs import job
from tillhouse.models.sales import read_sales
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.running import running_aggregate
from tillhouse.sources.scratch import materialize


def rfm_scores(sales: DataFrame, num_bins: int = 5) -> DataFrame:
    """Assign RFM scores from 1 to ``num_bins`` by the share of customers who do strictly worse.

    To avoid ranking all customers, the lower threshold of each score is derived from a histogram
    of each measure, and customers are compared against those few thresholds.
    """
    customers = sales.groupBy("customer_id").agg(
        F.unix_date(F.max("sale_day")).alias("last_day"),
        F.count_distinct("sale_day").alias("sale_days"),
        cents(F.sum("amount")).alias("net_spend"),
    )
    customers = materialize(customers, "customers")
    num_customers, latest_day = customers.agg(F.count("*"), F.max("last_day")).first()

    measures = {"r_score": "last_day", "f_score": "sale_days", "m_score": "net_spend"}
    values = F.array(*(F.col(name).cast(CENTS_TYPE) for name in measures.values()))
    histogram = customers.select(F.posexplode(values).alias("measure_no", "value"))
    histogram = histogram.groupBy("measure_no", "value").count()
    num_below = (
        F.col("reached")
        - F.col("count")
        - F.col("measure_no").cast("bigint") * num_customers
    )
    thresholds = (
        number_rows(histogram, ["measure_no", "value"], "value_no", reached="count")
        .withColumn("worse", num_below)
        .groupBy(
            "measure_no",
            F.expr(f"1 + {num_bins} * worse div {max(num_customers, 1)}").alias(
                "score"
            ),
        )
        .agg(F.min("value").alias("value"))
        .collect()
    )

    def compute_score(measure_no: int, measure: str) -> Column:
        measure_thresholds = (row for row in thresholds if row.measure_no == measure_no)
        scores = (
            F.when(F.col(measure) >= row.value, row.score) for row in measure_thresholds
        )
        return F.array_max(F.array(F.lit(1), *scores))

    return customers.select(
        "customer_id",
        (F.lit(latest_day) - F.col("last_day")).alias("recency_days"),
        "sale_days",
        "net_spend",
        *(
            compute_score(i, measure).alias(name)
            for i, (name, measure) in enumerate(measures.items())
        ),
    )


def weekly_cohorts(sales: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by week of first purchase."""
    first_week = F.min("week_start").over(Window.partitionBy("customer_id"))
    weeks_since = (F.datediff("week_start", "cohort_week") / 7).cast("int")
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        sales.groupBy("customer_id", "week_start")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(
            F.count("*").alias("active_customers"),
            cents(F.sum("amount")).alias("net_revenue"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_week",
            "weeks_since",
            "cohort_size",
            "active_customers",
            safe_divide("active_customers", "cohort_size").alias("retention"),
            "net_revenue",
        )
    )


def points_ledger(sales: DataFrame) -> DataFrame:
    """Return the points earned at each customer purchase, with running and rolling 28-day totals.

    Each entry is offset by a negative one 28 days later, so the rolling total can be computed as a
    running sum without a lookback window.
    """
    points = F.coalesce("loyalty_points", F.lit(0))
    sold_at = F.col("transaction_date")
    entries = F.array(
        F.struct(sold_at.alias("at"), points.alias("earned"), points.alias("recent")),
        F.struct(
            (sold_at + F.expr("INTERVAL 28 DAYS")).alias("at"),
            F.lit(None).alias("earned"),
            (-points).alias("recent"),
        ),
    )
    point_deltas = (
        sales.select("customer_id", F.inline(entries))
        .groupBy("customer_id", F.col("at").alias("transaction_date"))
        .agg(F.sum("earned").alias("points_earned"), F.sum("recent").alias("recent"))
    )
    ledger = running_aggregate(
        point_deltas,
        ["customer_id"],
        "transaction_date",
        F.sum,
        running_points="points_earned",
        points_28d="recent",
    )
    return ledger.filter(F.col("points_earned").isNotNull()).drop("recent")


@job
def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return rfm_scores(read_sales(spark, data_dir))


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each weekly cohort of new customers."""
    return weekly_cohorts(read_sales(spark, data_dir))


@job
def customer_points_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative points per customer; the dimension only stores the latest line's points."""
    return points_ledger(read_sales(spark, data_dir))
