"""Bootstrap a new warehouse from JSON exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import to_naive_utc
from tillhouse.ingestion.json_exports import seed_warehouse
from tillhouse.jobs import job
from tillhouse.plans.refresh import refresh
from tillhouse.plans.run_log import RunLog
from tillhouse.sources.inputs import read_input
from tillhouse.sources.warehouse import Warehouse


def bootstrap_from_exports(
    warehouse: Warehouse,
    export_files: DataFrame,
    run_at: datetime,
    *,
    strict: bool = False,
) -> DataFrame:
    """Seed the source table of an empty warehouse, refresh it once and return the summary.

    Rows that fail type conversion in staging, such as those with an unparseable timestamp, are
    quarantined; with ``strict`` they fail the run. Call again with the same ``run_at`` to resume.
    """
    if warehouse.raw.exists() and not RunLog(warehouse, to_naive_utc(run_at)).started(
        "ingest-1"
    ):
        raise FileExistsError(f"{warehouse.location} holds a warehouse already")
    seeded = seed_warehouse(warehouse, export_files)
    return refresh(warehouse, lambda _: seeded, run_at, quarantine=not strict)


@job
def warehouse_bootstrap(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_at: datetime = datetime(2025, 3, 24, 2),
    strict: bool = False,
) -> DataFrame:
    """Build every layer from the export files and return daily line counts and net revenue."""
    warehouse = warehouse or Warehouse.scratch(spark)
    export_files = read_input(spark, data_dir, "export_files")
    summary = bootstrap_from_exports(warehouse, export_files, run_at, strict=strict)
    dimension_cols = ("store_name", "product_name", "product_aisle")
    return summary.select(
        *dimension_cols, "transaction_date", "total_transactions", "net_revenue"
    )
