"""Maintain SCD Type 2 history tables from full snapshots, primarily for loyalty points."""

import logging
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import (
    list_dates_inclusive,
    timestamp_literal,
    month_start,
    to_naive_utc,
    to_utc_date,
)
from tillhouse.jobs import job
from tillhouse.models.dimensions import POINTS_ORDER
from tillhouse.models.staging import read_staged
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import distinct_with_next_value
from tillhouse.operators.versions import apply_snapshots, versions_from_observations
from tillhouse.sources.inputs import read_input
from tillhouse.sources.partitions import get_partition_values
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

KEY_COLUMNS = ("customer_id",)
TRACKED_COLUMNS = ("loyalty_points",)


@dataclass(frozen=True)
class Tracking:
    """SCD Type 2 configuration; see :func:`~tillhouse.operators.versions.apply_snapshots`."""

    key: tuple[str, ...]
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()
    close_missing: bool = True


LOYALTY_POINTS_SCD = Tracking(KEY_COLUMNS, TRACKED_COLUMNS)


class StaleSnapshotError(ValueError):
    """Raised when a snapshot is not newer than the latest timestamp in the target history."""


def overwrite_history(table: Table, history: DataFrame) -> None:
    """Overwrite the stored history, partitioned by the month in which each version closed."""
    table.replace(_with_closed_month(history))


def get_last_snapshot_time(table: Table) -> datetime | None:
    """Return the last snapshot time from commit metadata, scanning only after a full overwrite."""
    if committed_snapshot_at := table.version().notes.get("snapshot_at"):
        return datetime.fromisoformat(committed_snapshot_at)
    if not table.exists():
        return None
    return table.read().agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]


def record_snapshot(
    table: Table,
    snapshot: DataFrame,
    snapshot_at: datetime,
    config: Tracking = LOYALTY_POINTS_SCD,
) -> None:
    """Merge a full snapshot into a history table, tracking customer loyalty points by default.

    Reapplying the last snapshot is a no-op; an older one raises :class:`StaleSnapshotError`.
    """
    snapshot_at = to_naive_utc(snapshot_at)
    if table.version().notes.get("snapshot_at") == snapshot_at.isoformat():
        return
    if (
        watermark := get_last_snapshot_time(table)
    ) is not None and snapshot_at <= watermark:
        raise StaleSnapshotError(
            f"the snapshot of {snapshot_at} is not after {watermark}"
        )
    null_ts = F.lit(None).cast("timestamp_ntz")
    time_columns = {
        "snapshot_at": timestamp_literal(snapshot_at),
        "next_snapshot_at": null_ts,
    }
    _merge_snapshots(
        table, snapshot.withColumns(time_columns), snapshot_at, snapshot_at, config
    )


def record_snapshots(
    table: Table, snapshots: DataFrame, config: Tracking = LOYALTY_POINTS_SCD
) -> int:
    """Merge a batch of full snapshots, identified by ``snapshot_at``, in a single write.

    Return the number of snapshots skipped because they are not newer than the history.
    """
    snapshot_at = F.col("snapshot_at")
    watermark = get_last_snapshot_time(table)
    is_new = (
        F.lit(True) if watermark is None else snapshot_at > timestamp_literal(watermark)
    )
    snapshot_times = materialize(
        snapshots.select(snapshot_at).distinct(), "snapshot-times"
    )
    stale_count, first_at, last_at = snapshot_times.agg(
        F.count_if(~is_new), F.min(F.when(is_new, snapshot_at)), F.max(snapshot_at)
    ).first()
    if first_at is not None:
        next_times = distinct_with_next_value(
            snapshot_times, "snapshot_at", "next_snapshot_at"
        )
        new_snapshots = lookup(snapshots.filter(is_new), next_times, ["snapshot_at"])
        _merge_snapshots(table, new_snapshots, first_at, last_at, config)
    return stale_count


def rebuild_history(table: Table, observations: DataFrame, start_date: date) -> None:
    """Rebuild the history from ``start_date``, given all observations on or after that date.

    Expects one observation per customer and ``snapshot_at``. A missing observation does not close
    a version. The version valid just before ``start_date`` provides the initial state.
    """
    observations = observations.select(*KEY_COLUMNS, *TRACKED_COLUMNS, "snapshot_at")
    if not table.exists():
        overwrite_history(
            table,
            versions_from_observations(
                observations, KEY_COLUMNS, TRACKED_COLUMNS, "snapshot_at"
            ),
        )
        return
    months = observations.select(month_start(to_utc_date("snapshot_at")).alias("month"))
    affected_partitions = {None, *get_partition_values(months, "month")}
    existing = table.read_partitions(affected_partitions).drop("closed_month")
    closed_before_start = (to_utc_date("valid_to") < start_date).eqNullSafe(True)
    initial_state = existing.filter(
        ~closed_before_start & (to_utc_date("valid_from") < start_date)
    ).select(*KEY_COLUMNS, *TRACKED_COLUMNS, F.col("valid_from").alias("snapshot_at"))
    rebuilt = versions_from_observations(
        initial_state.union(observations), KEY_COLUMNS, TRACKED_COLUMNS, "snapshot_at"
    )
    history = existing.filter(closed_before_start).unionByName(rebuilt)
    table.replace_partitions(_with_closed_month(history), affected_partitions)


def find_removed_customers(snapshots: DataFrame) -> DataFrame:
    """Return one row per hard delete: a customer present in one snapshot but not the next."""
    next_times = distinct_with_next_value(
        snapshots, "snapshot_at", "deleted_at"
    ).dropna()
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_at")
    customer_snapshots = (
        snapshots.groupBy("customer_id", "snapshot_at")
        .agg(F.max("loyalty_points").alias("last_points"))
        .withColumn("returned_at", F.lead("snapshot_at").over(customer_window))
    )
    return (
        lookup(customer_snapshots, next_times, ["snapshot_at"], keyed_like=snapshots)
        .filter(~F.col("returned_at").eqNullSafe(F.col("deleted_at")))
        .select("customer_id", "deleted_at", "last_points", "returned_at")
    )


def build_history_from_log(staged: DataFrame) -> DataFrame:
    """Build the history in one pass, as if a snapshot had been taken after each ingestion date."""
    cumulative_window = Window.partitionBy("customer_id").orderBy("ingestion_date")
    daily_points = (
        staged.groupBy("customer_id", "ingestion_date")
        .agg(F.max(F.struct(*POINTS_ORDER)).alias("latest"))
        .withColumn(
            "loyalty_points", F.max("latest").over(cumulative_window)["loyalty_points"]
        )
    )
    return versions_from_observations(
        daily_points, KEY_COLUMNS, TRACKED_COLUMNS, "ingestion_date"
    )


@job
def scd2_snapshot(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply pending snapshots to the stored loyalty history, oldest first.

    A snapshot that is not newer than the history is skipped with a warning.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table("silver", "loyalty_history", "closed_month")
    if not table.exists():
        overwrite_history(table, read_input(spark, data_dir, "loyalty_history"))
    if stale_count := record_snapshots(
        table, read_input(spark, data_dir, "loyalty_snapshots")
    ):
        log.warning(
            "refused %d snapshots that are not newer than %s", stale_count, table.name
        )
    return table.read().drop("closed_month")


@job
def scd2_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers deleted between consecutive snapshots and when, if ever, they reappeared."""
    return find_removed_customers(read_input(spark, data_dir, "loyalty_snapshots"))


@job
def customer_history_backfill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill the daily history of customer loyalty points using only the raw log."""
    warehouse = warehouse or Warehouse.scratch(spark)
    history = build_history_from_log(read_staged(spark, data_dir))
    return warehouse.table("silver", "scd_customers_backfill").replace(history)


def _merge_snapshots(
    table: Table,
    snapshots: DataFrame,
    first_at: datetime,
    last_at: datetime,
    config: Tracking,
) -> None:
    """Atomically rewrite only the open-version partition and months in which versions may close."""
    months = {
        day.replace(day=1)
        for day in list_dates_inclusive(first_at.date(), last_at.date())
    }
    affected_partitions = {None, *months}
    existing = (
        table.read_partitions(affected_partitions).drop("closed_month")
        if table.exists()
        else None
    )
    history = apply_snapshots(existing, snapshots, first_at=first_at, **asdict(config))
    table.replace_partitions(
        _with_closed_month(history),
        affected_partitions,
        snapshot_at=last_at.isoformat(),
    )


def _with_closed_month(history: DataFrame) -> DataFrame:
    return history.withColumn("closed_month", month_start(to_utc_date("valid_to")))
