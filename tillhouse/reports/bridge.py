"""Week-over-week revenue bridge (price and volume analysis) for each store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import cents_or_zero
from tillhouse.jobs import job
from tillhouse.models.sales import read_sales, totals_by
from tillhouse.sources.scratch import materialize

_STORE_WEEK_KEY = ("store_name", "week_start")


def weekly_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each store's weekly revenue change into five effects that sum to it exactly.

    Products sold in only one of the two weeks are new or dropped. For the others, the volume effect
    is the change in units at the previous week's mean net price; the price effect is the remainder.
    ``other_effect`` covers the change in sales without a positive quantity, plus sub-cent rounding.
    A week is included if it or the previous week has sales, up to the latest week across stores.
    """
    milli_units = (F.col("quantity").cast("decimal(18,3)") * 1000).cast("bigint")
    weekly = totals_by(
        sales,
        [*_STORE_WEEK_KEY, "product_name"],
        takings="amount",
        amount=F.when(milli_units > 0, F.col("amount")),
        units=F.when(milli_units > 0, milli_units),
    )
    weekly = materialize(weekly, "weekly")

    def sum_at_lag(lag_days: int, column: str) -> Column:
        return F.sum(F.when(F.col("days_back") == lag_days, F.col(column)))

    week_over_week = (
        weekly.withColumn("days_back", F.explode(F.lit([0, 7])))
        .withColumn("week_start", F.date_add("week_start", "days_back"))
        .filter(F.col("week_start") <= weekly.agg(F.max("week_start")).scalar())
        .groupBy(*_STORE_WEEK_KEY, "product_name")
        .agg(
            sum_at_lag(7, "takings").alias("takings_before"),
            sum_at_lag(0, "takings").alias("takings_now"),
            cents_or_zero(sum_at_lag(7, "amount")).alias("before"),
            cents_or_zero(sum_at_lag(0, "amount")).alias("now"),
            sum_at_lag(7, "units").alias("units_before"),
            sum_at_lag(0, "units").alias("units_now"),
        )
    )
    prev_amount = F.col("before")
    curr_amount = F.col("now")
    # Integer division keeps this exact. Fractions of a cent are attributed to the price effect.
    volume_effect = F.expr(
        "(before * 100 * (units_now - units_before) div units_before) * 0.01"
    )
    effects = {
        "volume_effect": volume_effect,
        "price_effect": curr_amount - prev_amount - volume_effect,
        "new_products": F.when(F.col("units_before").isNull(), curr_amount),
        "dropped_products": F.when(F.col("units_now").isNull(), -prev_amount),
    }
    prev_total, curr_total = (
        cents_or_zero(F.sum(c)) for c in ("takings_before", "takings_now")
    )
    return week_over_week.groupBy(*_STORE_WEEK_KEY).agg(
        prev_total.alias("previous_revenue"),
        *(cents_or_zero(F.sum(amount)).alias(name) for name, amount in effects.items()),
        cents_or_zero(curr_total - prev_total - F.sum(curr_amount - prev_amount)).alias(
            "other_effect"
        ),
        curr_total.alias("net_revenue"),
    )


@job
def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each store's weekly revenue change to volume, price and assortment changes."""
    return weekly_bridge(read_sales(spark, data_dir))
