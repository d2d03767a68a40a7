"""Streaming updates to the fact table, sales summary, customer dimension and customer history."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.times import to_utc_date
from tillhouse.history.snapshots import KEY_COLUMNS, TRACKED_COLUMNS, rebuild_history
from tillhouse.jobs import job
from tillhouse.models.dimensions import POINTS_ORDER, with_surrogate_key
from tillhouse.models.fact import FACT_COLUMNS, fact_rows, upsert_facts
from tillhouse.models.staging import stage
from tillhouse.models.summary import MaterializedSummary
from tillhouse.operators.upsert import upsert
from tillhouse.sources.inputs import RAW_LOG, stream_input
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sinks import process_available_data, foreach_batch

LIVE_CUSTOMERS = "dim_customers_live"


def maintain_fact(raw_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert raw rows into the fact table, even if their keys are not yet in the dimensions."""
    return foreach_batch(
        stage(raw_df),
        warehouse.fact.folder,
        lambda df, _: upsert_facts(warehouse, fact_rows(df)),
    )


def maintain_summary(
    raw_df: DataFrame, summary: MaterializedSummary
) -> DataStreamWriter:
    """Recompute the summary for the sale days affected by each micro-batch."""
    return foreach_batch(
        stage(raw_df), summary.table.folder, lambda df, _: summary.apply(df)
    )


def maintain_customer_changes(raw_df: DataFrame, changes: Table) -> DataStreamWriter:
    """Write each micro-batch's customer changes to a table partitioned by ``batch_no``."""
    return foreach_batch(
        stage(raw_df), changes.folder, partial(add_customer_changes, changes)
    )


def add_customer_changes(
    changes: Table, staged: DataFrame, batch_no: int, max_batches: int = 50
) -> None:
    """Append one row per customer in the batch, compacting the table every ``max_batches`` batches.

    The batch number is committed with the data, so a replayed batch is skipped.
    """

    def aggregate_by_customer(df: DataFrame) -> DataFrame:
        agg_exprs = F.max("latest").alias("latest"), F.min("first_seen").alias(
            "first_seen"
        )
        return (
            df.groupBy(*KEY_COLUMNS)
            .agg(*agg_exprs)
            .withColumn("batch_no", F.lit(batch_no))
        )

    if batch_no <= changes.version().notes.get("batch_no", -1):
        return
    change_cols = F.struct(*POINTS_ORDER).alias("latest"), F.col("_ingested_at").alias(
        "first_seen"
    )
    changes_df = staged.select(*KEY_COLUMNS, *change_cols)
    partitions_to_replace = {batch_no}
    if len(existing_partitions := changes.version().subfolders) >= max_batches:
        changes_df = changes_df.unionByName(changes.read().select(*changes_df.columns))
        partitions_to_replace.update(existing_partitions)
    keyed_df = with_surrogate_key(aggregate_by_customer(changes_df), "customer")
    changes.replace_partitions(
        keyed_df, partitions_to_replace, regroup=False, batch_no=batch_no
    )


def publish_customers(warehouse: Warehouse, changes: Table) -> DataFrame:
    """Publish the live customer dimension as a view that merges the stored changes."""
    query = f"""
        SELECT customer_key, customer_id, max(latest).loyalty_points AS loyalty_points,
               max(latest).transaction_date AS last_transaction_date,
               min(first_seen) AS first_ingested_at
        FROM {changes.registered_name()}
        GROUP BY customer_key, customer_id
    """
    return warehouse.publish_view("silver", LIVE_CUSTOMERS, query)


def maintain_history(
    snapshots_df: DataFrame, snapshot_table: Table, history_table: Table
) -> DataStreamWriter:
    """Maintain an SCD Type 2 history of loyalty points in a table partitioned by ``closed_month``.

    A late-arriving snapshot can split a version or merge two, which can't be resolved from the
    history alone. Snapshots are therefore stored in ``snapshot_table``, partitioned by
    ``snapshot_day``, and the history is rebuilt from the earliest day in each batch.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = batch_df.withColumn("snapshot_day", to_utc_date("snapshot_at"))
        affected_days = upsert(
            snapshot_table, batch_df, [*KEY_COLUMNS, "snapshot_at"], TRACKED_COLUMNS
        ).partitions
        if affected_days or not history_table.exists():
            since = min(affected_days, default=date.max)
            rebuild_history(
                history_table,
                snapshot_table.read().filter(F.col("snapshot_day") >= since),
                since,
            )

    return foreach_batch(snapshots_df, history_table.folder, process_batch)


@job
def stream_fact_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the available raw rows into the fact table, regardless of arrival order."""
    warehouse = warehouse or Warehouse.scratch(spark)
    process_available_data(
        maintain_fact(stream_input(spark, data_dir, RAW_LOG), warehouse)
    )
    return warehouse.fact.read().select(*FACT_COLUMNS)


@job
def stream_sales_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the materialized sales summary from the available raw rows."""
    summary = MaterializedSummary(warehouse or Warehouse.scratch(spark))
    process_available_data(
        maintain_summary(stream_input(spark, data_dir, RAW_LOG), summary)
    )
    return summary.table.read().drop("last_ingestion_date")


@job
def stream_dim_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the live customer dimension incrementally, without rereading older raw rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    changes = warehouse.table("silver", "customer_changes", "batch_no")
    process_available_data(
        maintain_customer_changes(stream_input(spark, data_dir, RAW_LOG), changes)
    )
    return publish_customers(warehouse, changes)


@job
def stream_customer_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the loyalty points history from balance snapshots, which may arrive out of order."""
    warehouse = warehouse or Warehouse.scratch(spark)
    snapshot_table = warehouse.table("silver", "observed_points", "snapshot_day")
    history_table = warehouse.table("silver", "scd_customers_live", "closed_month")
    process_available_data(
        maintain_history(
            stream_input(spark, data_dir, "loyalty_snapshots"),
            snapshot_table,
            history_table,
        )
    )
    return history_table.read().drop("closed_month")
