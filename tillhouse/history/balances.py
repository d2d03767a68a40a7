"""Point-in-time queries over a loyalty points history that may contain invalid versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import date_sequence, to_utc_date
from tillhouse.history.snapshots import KEY_COLUMNS, TRACKED_COLUMNS
from tillhouse.jobs import job
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.running import join_as_of, running_aggregate
from tillhouse.operators.versions import build_change_timeline
from tillhouse.sources.inputs import SOURCE_TABLE, read_input


def with_points_at_sale(line_items: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``points_at_sale`` and ``version_from`` from the version valid at the time of sale."""
    changes = build_change_timeline(history, KEY_COLUMNS, TRACKED_COLUMNS).select(
        *KEY_COLUMNS,
        "changed_at",
        F.col("loyalty_points").alias("points_at_sale"),
        F.col("valid_from").alias("version_from"),
    )
    return join_as_of(
        line_items, changes, KEY_COLUMNS, "transaction_date", "changed_at"
    )


def compute_daily_balance(history: DataFrame) -> DataFrame:
    """Compute the end-of-day customer count and total points for every date the history spans.

    To avoid exploding versions into daily rows, each customer's last change of the day is
    converted to a delta, and the balances are running totals of those deltas.
    """
    end_of_day = build_change_timeline(
        history, KEY_COLUMNS, TRACKED_COLUMNS
    ).withColumn("balance_day", to_utc_date("changed_at"))
    end_of_day = latest_per_key(
        end_of_day, [*KEY_COLUMNS, "balance_day"], ["changed_at"]
    )
    customer_window = Window.partitionBy(*KEY_COLUMNS).orderBy("balance_day")
    is_active = F.col("valid_from").isNotNull().cast("bigint")
    points = F.coalesce("loyalty_points", F.lit(0))
    deltas = end_of_day.select(
        "balance_day",
        (is_active - F.lag(is_active, default=0).over(customer_window)).alias(
            "customers"
        ),
        (points - F.lag(points, default=0).over(customer_window)).alias("points"),
    )
    date_range = date_sequence(
        to_utc_date(F.min("valid_from")),
        to_utc_date(F.max(F.greatest("valid_from", "valid_to"))),
    )
    date_spine = history.agg(date_range.alias("days")).select(
        F.explode("days").alias("balance_day")
    )
    daily_deltas = (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("balance_day")
        .agg(F.sum("customers").alias("customers"), F.sum("points").alias("points"))
    )
    return number_rows(
        daily_deltas,
        ["balance_day"],
        "day_no",
        customer_count="customers",
        total_points="points",
    ).select("balance_day", "customer_count", "total_points")


def check_history_integrity(history: DataFrame) -> DataFrame:
    """Count each customer's versions that are open, empty, overlapping or preceded by a gap."""
    is_open = F.col("valid_to").isNull()
    is_nonempty = is_open | (F.col("valid_to") > F.col("valid_from"))
    end = F.struct(is_open.alias("never"), F.col("valid_to").alias("at"))
    stats_by_start = history.groupBy(*KEY_COLUMNS, "valid_from").agg(
        F.count("*").alias("versions"),
        F.count_if(is_open).alias("open"),
        F.count_if(is_nonempty).alias("lasting"),
        F.max(F.when(is_nonempty, end)).alias("end"),
    )

    max_prior_end = F.col("reach")
    start = F.col("valid_from")
    # Among non-empty versions with the same valid_from, all but the first always count as overlaps.
    first_overlaps = F.coalesce(
        max_prior_end["never"] | (start < max_prior_end["at"]), F.lit(False)
    )
    overlap_count = F.when(
        F.col("lasting") > 0, F.col("lasting") - 1 + first_overlaps.cast("int")
    )
    follows_gap = (F.col("lasting") > 0) & (start > max_prior_end["at"])
    return (
        running_aggregate(
            stats_by_start,
            KEY_COLUMNS,
            "valid_from",
            F.max,
            exclusive=True,
            reach="end",
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.sum("versions").alias("version_count"),
            F.sum("open").alias("open_count"),
            F.sum(F.col("versions") - F.col("lasting")).alias("empty_count"),
            F.sum(overlap_count.otherwise(0)).alias("overlap_count"),
            F.count_if(follows_gap).alias("gap_count"),
        )
        .withColumn("is_sound", F.col("empty_count") + F.col("overlap_count") == 0)
    )


@job
def history_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each source line item with the customer's loyalty points at the time of sale."""
    line_items = read_input(spark, data_dir, SOURCE_TABLE).select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "product_name",
        "final_amount",
    )
    return with_points_at_sale(
        line_items, read_input(spark, data_dir, "loyalty_history")
    )


@job
def history_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of loyalty members and their outstanding points for each day."""
    return compute_daily_balance(read_input(spark, data_dir, "loyalty_history"))


@job
def history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers whose stored history has empty or overlapping versions."""
    return check_history_integrity(read_input(spark, data_dir, "loyalty_history"))
