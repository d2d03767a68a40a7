"""Match returns, which the fact table excludes, to their original purchases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE, cents
from tillhouse.functions.text import standardize_names
from tillhouse.jobs import job
from tillhouse.operators.running import join_as_of
from tillhouse.sources.inputs import SOURCE_TABLE, read_input

_CUSTOMER_PRODUCT_KEY = ("customer_id", "product_name")
# Sum quantities as decimals so that three returns of 0.1 don't exceed a purchase of 0.3.
_QUANTITY_TYPE = "decimal(28,6)"


def match_returns_to_purchases(lines: DataFrame) -> DataFrame:
    """As-of join each negative-quantity line to the customer's latest purchase of the product.

    Purchases are aggregated by customer, product and timestamp, using the highest unit price.
    The ``finding`` is ``no_purchase``; ``more_than_bought``, if cumulative returns up to and
    including this one exceed the purchased quantity; ``above_price_paid``; or ``ok``.
    """
    quantity = F.col("quantity")
    price = cents(F.col("unit_price").cast(MONEY_TYPE))
    lines = standardize_names(lines)
    returns = lines.filter(quantity < 0).select(
        "transaction_id",
        *_CUSTOMER_PRODUCT_KEY,
        F.col("transaction_date").alias("returned_at"),
        (-quantity).alias("quantity_returned"),
        price.alias("price_refunded"),
    )
    purchases = (
        lines.filter(quantity > 0)
        .groupBy(*_CUSTOMER_PRODUCT_KEY, "transaction_date")
        .agg(
            F.sum(quantity.cast(_QUANTITY_TYPE)).alias("bought"),
            F.max(price).alias("price_paid"),
        )
        .withColumn("bought_at", F.col("transaction_date"))
    )
    deduped = returns.groupBy(*returns.columns).agg(F.count("*").alias("copies"))
    joined = join_as_of(
        deduped, purchases, _CUSTOMER_PRODUCT_KEY, "returned_at", "transaction_date"
    )

    # Unmatched returns need no running total, so partition them by return time to avoid skew.
    purchase_window = Window.partitionBy(
        *_CUSTOMER_PRODUCT_KEY, F.coalesce("bought_at", "returned_at")
    )
    order = "returned_at", "transaction_id", "quantity_returned", "price_refunded"
    units = F.col("quantity_returned").cast(_QUANTITY_TYPE)
    finding = (
        F.when(F.col("bought_at").isNull(), "no_purchase")
        .when(
            F.col("returned") - units * F.col("to_come") > F.col("bought"),
            "more_than_bought",
        )
        .when(F.col("price_refunded") > F.col("price_paid"), "above_price_paid")
        .otherwise("ok")
    )
    return (
        joined.withColumn(
            "returned",
            F.sum(units * F.col("copies")).over(purchase_window.orderBy(*order)),
        )
        .withColumn("to_come", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .select(
            *returns.columns,
            "bought_at",
            F.col("bought").cast("double").alias("quantity_bought"),
            "price_paid",
            finding.alias("finding"),
        )
    )


@job
def matched_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to a purchase, and flag refunds that are unmatched or exceed it."""
    return match_returns_to_purchases(read_input(spark, data_dir, SOURCE_TABLE))
