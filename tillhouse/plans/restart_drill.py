"""Test recovery by injecting a failure into a refresh's largest write and restarting the run."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import cents_or_zero
from tillhouse.functions.times import timestamp_literal
from tillhouse.ingestion.extracts import SOURCE_TABLES
from tillhouse.jobs import job
from tillhouse.models.lines import with_sale_day
from tillhouse.plans.refresh import bootstrap, refresh
from tillhouse.sources.inputs import folder_source
from tillhouse.sources.tables import Table, Version
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class InjectedFailureError(Exception):
    """The planned failure."""


class _FailingTable(Table):
    def publish(self, version: Version) -> None:
        raise InjectedFailureError(f"stopped while writing {self.name}")


def with_commit_failure(table: Table) -> Table:
    """Return a handle to ``table`` whose writes fail after writing data files but before committing."""
    return _FailingTable(
        table.spark, table.name, table.folder, table.partition_by, table.cluster_by
    )


def count_rows_by_sale_day(warehouse: Warehouse, run_at: datetime) -> DataFrame:
    """Count raw rows, fact rows and fact rows ingested at ``run_at``, and sum revenue, per sale day."""
    raw = with_sale_day(warehouse.raw.read()).select("sale_day")
    facts = warehouse.fact.read().select("sale_day", "_ingested_at", "final_amount")
    is_fact = F.col("_ingested_at").isNotNull()
    return (
        raw.unionByName(facts, allowMissingColumns=True)
        .groupBy("sale_day")
        .agg(
            F.count_if(~is_fact).alias("raw_rows"),
            F.count_if(is_fact).alias("fact_rows"),
            F.count_if(F.col("_ingested_at") == timestamp_literal(run_at)).alias(
                "refreshed_rows"
            ),
            cents_or_zero(F.sum("final_amount")).alias("net_revenue"),
        )
    )


@job
def daily_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failed fact table write in a scratch warehouse, then restart the refresh.

    Returns row counts of the stored tables to verify that no data was lost or duplicated.
    """
    warehouse = Warehouse.scratch(spark)
    source = folder_source(spark, data_dir, SOURCE_TABLES)
    run_at = bootstrap(warehouse, data_dir)

    failing_warehouse = Warehouse(spark, warehouse.location, warehouse.schemas)
    failing_warehouse.fact = with_commit_failure(failing_warehouse.fact)
    try:
        refresh(failing_warehouse, source, run_at)
        log.warning("the extract has no valid line, so there was no write to stop")
    except InjectedFailureError as error:
        log.info("%s; restarting", error)

    refresh(warehouse, source, run_at)
    return count_rows_by_sale_day(warehouse, run_at)
