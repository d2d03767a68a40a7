"""Sessionize sales into shopping trips by customer, store and inactivity gap.

Spark's session windows require a watermark and therefore drop late rows. Here a sale can arrive
arbitrarily late and still extend an existing trip or merge two.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import cents
from tillhouse.functions.text import standardize_names
from tillhouse.functions.times import to_utc_date
from tillhouse.jobs import job
from tillhouse.models.sales import to_sales
from tillhouse.sources.inputs import SOURCE_TABLE, stream_input
from tillhouse.sources.partitions import get_partition_values
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sinks import process_available_data, foreach_batch

# Maximum gap (inclusive) between consecutive sales in the same trip.
SESSION_GAP = "INTERVAL 30 MINUTES"

_SESSION_KEYS = ("customer_id", "store_name")


def write_trips(sales_df: DataFrame, table: Table) -> DataStreamWriter:
    """Maintain a table of trips partitioned by their start date, ``trip_day``."""
    return foreach_batch(
        sales_df,
        table.folder,
        lambda df, batch_no: merge_trips_batch(table, df, batch_no),
    )


def merge_trips_batch(table: Table, sales_df: DataFrame, batch_no: int) -> None:
    """Merge a batch of sales into the affected partitions of the trips table.

    The batch number is committed with the data, so a replayed batch is not double-counted.
    """
    if batch_no <= table.version().notes.get("batch_no", -1):
        return
    if not table.exists():
        table.replace(_merge_sessions(_pieces(sales_df)), batch_no=batch_no)
        return
    partial_trips_df = materialize(_pieces(sales_df), "trip-pieces")
    affected_days = _get_affected_days(table.read(), partial_trips_df)
    existing_df = table.read_partitions(affected_days).drop("trip_day")
    table.replace_partitions(
        _merge_sessions(existing_df.unionByName(partial_trips_df)),
        affected_days,
        batch_no=batch_no,
    )


@job
def stream_shopping_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sessionize the available sales into trips, which may span several receipts."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "gold", "shopping_trips", "trip_day"
    )
    process_available_data(
        write_trips(to_sales(stream_input(spark, data_dir, SOURCE_TABLE)), table)
    )
    return (
        table.read().withColumn("net_spend", cents("amount")).drop("amount", "trip_day")
    )


def _pieces(sales_df: DataFrame) -> DataFrame:
    """Pre-aggregate sales into partial trips using tumbling windows of length ``SESSION_GAP``.

    Sales in one window always belong to the same trip. This leaves at most a few dozen rows per
    session key and day, regardless of how many sales a customer has.
    """
    return (
        standardize_names(sales_df)
        .groupBy(*_SESSION_KEYS, F.window("transaction_date", SESSION_GAP))
        .agg(
            F.min("transaction_date").alias("trip_start"),
            F.max("transaction_date").alias("trip_end"),
            F.count("*").alias("line_count"),
            F.sum("amount").alias("amount"),
        )
        .drop("window")
    )


def _get_affected_days(trips_df: DataFrame, partial_trips_df: DataFrame) -> set[date]:
    """Return the ``trip_day`` partitions to rewrite.

    These are the days within ``SESSION_GAP`` of a partial trip, plus the start days of existing
    trips that extend into them.
    """
    padded_bounds = F.array(
        F.col("trip_start") - F.expr(SESSION_GAP),
        F.col("trip_end") + F.expr(SESSION_GAP),
    )
    days = get_partition_values(
        partial_trips_df.select(
            F.explode(padded_bounds.cast("array<date>")).alias("day")
        ),
        "day",
    )
    if not days:
        return days
    first_day = F.col("trip_day")
    last_day = to_utc_date("trip_end")
    overnight_trips_df = trips_df.filter(
        (F.col("trip_end") >= F.lit(min(days)).cast("timestamp_ntz"))
        & (last_day > first_day)
        & F.exists(F.lit(sorted(days)), lambda day: day.between(first_day, last_day))
    )
    return days | get_partition_values(overnight_trips_df, "trip_day")


def _merge_sessions(partial_trips_df: DataFrame) -> DataFrame:
    """Merge partial trips that overlap or are at most ``SESSION_GAP`` apart."""
    window_spec = Window.partitionBy(*_SESSION_KEYS).orderBy("trip_start", "trip_end")
    max_prev_end = F.max("trip_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_trips_df.withColumn(
            "starts", F.col("trip_start") > max_prev_end + F.expr(SESSION_GAP)
        )
        .withColumn("trip_no", F.count_if("starts").over(window_spec))
        .groupBy(*_SESSION_KEYS, "trip_no")
        .agg(
            F.min("trip_start").alias("trip_start"),
            F.max("trip_end").alias("trip_end"),
            F.sum("line_count").alias("line_count"),
            F.sum("amount").alias("amount"),
        )
        .drop("trip_no")
        .withColumn("trip_day", to_utc_date("trip_start"))
    )
