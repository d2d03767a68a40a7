"""SCD Type 2 history of product reference prices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import mean_cents
from tillhouse.history.snapshots import (
    Tracking,
    get_last_snapshot_time,
    record_snapshot,
)
from tillhouse.jobs import job
from tillhouse.models.dimensions import NATURAL_KEYS
from tillhouse.models.sales import totals_by
from tillhouse.models.staging import read_staged, stage
from tillhouse.sources.inputs import SOURCE_TABLE, read_input
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

PRODUCT_PRICES_SCD = Tracking(
    NATURAL_KEYS["product"], ("avg_unit_price",), carried=("row_count",)
)


@job
def dimension_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    past_midnights: tuple[datetime, ...] = (
        datetime(2025, 2, 1),
        datetime(2025, 3, 17),
    ),
    whole_log_at: datetime = datetime(2025, 3, 21),
    source_at: datetime = datetime(2025, 3, 24),
) -> DataFrame:
    """Maintain an SCD Type 2 history of mean product prices from the raw log and source table.

    Snapshots are taken of the log as of each of ``past_midnights``, the full log, and the source
    table. Snapshots that are not newer than the stored history are skipped.
    """
    table = (warehouse or Warehouse.scratch(spark)).table(
        "silver", "scd_products", "closed_month"
    )
    daily_totals = materialize(
        _aggregate_price_totals(read_staged(spark, data_dir), "ingestion_date"),
        "prices",
    )
    snapshots = {
        ts: daily_totals.filter(F.col("ingestion_date") < ts.date())
        for ts in past_midnights
    }
    snapshots[whole_log_at] = daily_totals
    snapshots[source_at] = _aggregate_price_totals(
        stage(read_input(spark, data_dir, SOURCE_TABLE), keep=())
    )

    last_snapshot_at = get_last_snapshot_time(table) or datetime.min
    for snapshot_at in sorted(ts for ts in snapshots if ts > last_snapshot_at):
        record_snapshot(
            table,
            _compute_mean_prices(snapshots[snapshot_at]),
            snapshot_at,
            PRODUCT_PRICES_SCD,
        )
    return table.read().drop("scd_id", "updated_at", "closed_month")


def _aggregate_price_totals(staged: DataFrame, *extra_keys: str) -> DataFrame:
    valid_rows = staged.dropna(subset="product_name")
    has_price = F.isnotnull("unit_price").cast("int")
    group_keys = [*PRODUCT_PRICES_SCD.key, *extra_keys]
    return totals_by(
        valid_rows, group_keys, price_sum="unit_price", price_count=has_price
    )


def _compute_mean_prices(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*PRODUCT_PRICES_SCD.key).agg(
        mean_cents("sum(price_sum)", "sum(price_count)").alias("avg_unit_price"),
        F.sum("line_count").alias("row_count"),
    )
