"""Storage smoke tests that run each type of write in scratch space and read the result back.

Run these first on a new cluster to verify that its file system and catalog support every
operation the refresh requires.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ingestion.extracts import SOURCE_TABLES, load_table, stamp
from tillhouse.ingestion.table_list import TRANSACTIONS, TableSpec
from tillhouse.jobs import job
from tillhouse.models.fact import current_facts
from tillhouse.models.staging import read_staged
from tillhouse.sources.inputs import SOURCE_TABLE, folder_source, read_input
from tillhouse.sources.warehouse import Warehouse

_RUN_AT = datetime(2025, 3, 24, 2)


@job
def stamped_extract(
    spark: SparkSession, data_dir: str, run_at: datetime = _RUN_AT
) -> DataFrame:
    """Return the rows that a refresh at ``run_at`` would append to the raw log."""
    return stamp(read_input(spark, data_dir, SOURCE_TABLE), TRANSACTIONS, run_at)


@job
def try_append(
    spark: SparkSession, data_dir: str, run_at: datetime = _RUN_AT
) -> DataFrame:
    """Load the untyped extract into an unpartitioned raw table."""
    return _load_bronze_table(
        spark, data_dir, TableSpec(1, "untyped_transactions", "raw_untyped"), run_at
    )


@job
def try_append_by_day(
    spark: SparkSession, data_dir: str, run_at: datetime = _RUN_AT
) -> DataFrame:
    """Load the loyalty snapshots into a raw table partitioned by snapshot date."""
    spec = TableSpec(1, "loyalty_snapshots", "raw_loyalty_snapshots", "snapshot_at")
    return _load_bronze_table(spark, data_dir, spec, run_at)


@job
def try_scan_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loyalty history to the silver layer and read it back by its catalog name."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table("silver", "history").replace(
        read_input(spark, data_dir, "loyalty_history")
    )
    return warehouse.scan("silver", "history")


@job
def try_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loyalty history, then overwrite the table with its own current records."""
    table = Warehouse.scratch(spark).table("silver", "history")
    history_df = table.replace(read_input(spark, data_dir, "loyalty_history"))
    return table.replace(history_df.filter(F.col("valid_to").isNull()))


@job
def try_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of snapshot totals over an empty table, then populate the table."""
    warehouse = Warehouse.scratch(spark)
    snapshots_df = read_input(spark, data_dir, "loyalty_snapshots")
    table = warehouse.table("silver", "snapshots")
    table.replace(snapshots_df.filter(F.lit(False)))
    select_list = (
        "snapshot_at, count(*) AS row_count, sum(loyalty_points) AS total_points"
    )
    warehouse.publish_view(
        "gold", "totals", f"SELECT {select_list} FROM {table.name} GROUP BY ALL"
    )
    table.replace(snapshots_df)
    return warehouse.scan("gold", "totals")


@job
def try_clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts partitioned by day and clustered by store and product; count rows per cluster."""
    fact = Warehouse.scratch(spark).fact
    fact_df = fact.replace(current_facts(read_staged(spark, data_dir)))
    return fact_df.groupBy(fact.partition_by, *fact.cluster_by).agg(
        F.count("*").alias("row_count")
    )


def _load_bronze_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, run_at: datetime
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load_table(warehouse, folder_source(spark, data_dir, SOURCE_TABLES), spec, run_at)
    return warehouse.log("bronze", spec.dest).read()
