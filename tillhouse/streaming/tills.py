"""Point-of-sale monitoring: sliding-window revenue and price alerts from streaming line items."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import MONEY_TYPE, cents
from tillhouse.functions.text import title_case
from tillhouse.functions.times import to_utc_date
from tillhouse.jobs import job
from tillhouse.models.dimensions import products_of
from tillhouse.models.lines import filter_named_lines
from tillhouse.models.sales import to_sales, totals_by
from tillhouse.models.staging import read_staged
from tillhouse.operators.lookup import lookup
from tillhouse.sources.inputs import SOURCE_TABLE, stream_input
from tillhouse.sources.partitions import get_partition_values
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sinks import AppendSink, process_available_data, foreach_batch

_ALERT_COLUMNS = (
    "transaction_id",
    "store_name",
    "transaction_date",
    "product_name",
    "aisle",
)


def write_sliding_revenue(sales: DataFrame, table: Table) -> DataStreamWriter:
    """Maintain revenue per store over 1-hour windows that slide every 15 minutes.

    ``table`` is partitioned by ``window_day``.
    """
    return foreach_batch(sales, table.folder, partial(add_to_windows, table))


def add_to_windows(table: Table, sales: DataFrame, batch_no: int) -> None:
    """Merge a batch's unrounded sums into its days' stored windows, keeping the stream stateless.

    The batch number is committed with the data, so a replayed batch is not double-counted.
    """
    if batch_no <= table.version().notes.get("batch_no", -1):
        return
    bucketed_df = sales.withColumn(
        "quarter", F.window("transaction_date", "15 minutes")["start"]
    )
    totals_df = materialize(
        totals_by(bucketed_df, ["store_name", "quarter"], amount="amount"), "sums"
    )
    partial_sums_df = totals_df.withColumn(
        "window", F.window("quarter", "1 hour", "15 minutes")
    ).select(
        "store_name",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        to_utc_date("window.start").alias("window_day"),
        "line_count",
        "amount",
    )
    affected_days = get_partition_values(partial_sums_df, "window_day")
    if table.exists():
        partial_sums_df = partial_sums_df.unionByName(
            table.read_partitions(affected_days).drop("net_revenue")
        )
    windows_df = partial_sums_df.groupBy(
        "store_name", "window_start", "window_end", "window_day"
    ).agg(
        F.sum("line_count").alias("line_count"),
        cents(F.sum("amount")).alias("net_revenue"),
        F.sum("amount").alias("amount"),
    )
    table.replace_partitions(windows_df, affected_days, batch_no=batch_no)


def price_alerts(
    lines_df: DataFrame, products_df: DataFrame, historical_df: DataFrame
) -> DataFrame:
    """Return the line items priced below half or above twice their product's average price.

    ``historical_df`` is only used to detect hot join keys, which can't be computed on a stream.
    """
    join_keys = {"_product": title_case("product_name"), "_aisle": title_case("aisle")}
    price = F.col("unit_price")
    reference_price = F.col("reference_price")
    avg_prices_df = products_df.select("product_name", "aisle", "avg_unit_price")
    priced_lines_df = filter_named_lines(
        lines_df.filter(price.isNotNull()), ["product_name", "aisle"]
    )
    joined_df = lookup(
        priced_lines_df.select(*_ALERT_COLUMNS, price.cast(MONEY_TYPE)).withColumns(
            join_keys
        ),
        avg_prices_df.toDF(*join_keys, "reference_price").filter(reference_price > 0),
        list(join_keys),
        keyed_like=historical_df.withColumns(join_keys),
    )
    lower_bound, upper_bound = (
        (reference_price * F.expr(factor)).cast(MONEY_TYPE) for factor in ("0.5", "2")
    )
    direction = F.when(price < lower_bound, "low").when(price > upper_bound, "high")
    return (
        joined_df.filter(direction.isNotNull())
        .withColumn("direction", direction)
        .drop(*join_keys)
    )


@job
def stream_sliding_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute revenue per store over 1-hour windows that slide every 15 minutes."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "gold", "sliding_revenue", "window_day"
    )
    process_available_data(
        write_sliding_revenue(
            to_sales(stream_input(spark, data_dir, SOURCE_TABLE)), table
        )
    )
    return table.read().drop("window_day", "amount")


@job
def stream_price_alerts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Emit an alert for each incoming line item whose price suggests a data entry error."""
    alert_sink = AppendSink(
        warehouse or Warehouse.scratch(spark), "gold", "price_alerts"
    )
    staged_df = read_staged(spark, data_dir)
    lines_df = stream_input(spark, data_dir, SOURCE_TABLE)
    products_df = materialize(products_of(staged_df), "products")
    process_available_data(
        alert_sink.writer(price_alerts(lines_df, products_df, staged_df))
    )
    return alert_sink.read()
