"""Run a single layer of an existing warehouse."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrently import run_concurrently
from tillhouse.ingestion.extracts import SOURCE_TABLES
from tillhouse.ingestion.table_list import TRANSACTIONS, TableSpec
from tillhouse.jobs import job
from tillhouse.models.summary import SUMMARY_VIEW, publish_summary
from tillhouse.plans.refresh import bootstrap, ingest, model_steps
from tillhouse.sources.inputs import Source, folder_source
from tillhouse.sources.literals import literal_table
from tillhouse.sources.scratch import tidy_scratch
from tillhouse.sources.warehouse import Warehouse

# Refresh steps for each layer between ingestion and gold.
_MODEL_LAYERS = {
    "bronze": ["staging"],
    "silver": ["dimensions", "fact"],
    "snapshot": ["history"],
}
LAYER_RUNS = ("ingest", *_MODEL_LAYERS, "gold")

# Maps each report column to the Warehouse attribute of the table it counts.
_ROW_COUNT_TABLES = {
    "raw_rows": "raw",
    "staging_rows": "staging",
    "customer_rows": "customers",
    "store_rows": "stores",
    "product_rows": "products",
    "fact_rows": "fact",
    "history_rows": "customer_history",
}


@tidy_scratch()
def run_layer(
    warehouse: Warehouse,
    layer: str,
    run_at: datetime,
    source: Source | None = None,
    tables: Sequence[TableSpec] = (TRANSACTIONS,),
) -> None:
    """Run one of ``LAYER_RUNS``, writing only that layer's tables.

    Only ``ingest`` requires ``source``. The other layers read stored tables and, if one is missing,
    raise an error that names it.
    """
    if layer == "ingest" and source:
        ingest(warehouse, source, run_at, tables)
    elif layer == "gold":
        publish_summary(warehouse)
    elif layer in _MODEL_LAYERS:
        steps = model_steps(warehouse, run_at)
        for name in _MODEL_LAYERS[layer]:
            steps[name]()
    else:
        raise ValueError(
            f"{layer!r} must be one of {LAYER_RUNS}, and ingest needs a source"
        )


@job
def layer_runs(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the next nightly refresh layer by layer and report table row counts after each."""
    warehouse = warehouse or Warehouse.scratch(spark)
    source = folder_source(spark, data_dir, SOURCE_TABLES)
    run_at = bootstrap(warehouse, data_dir)
    report = []
    for layer in LAYER_RUNS:
        run_layer(warehouse, layer, run_at, source)
        table_dfs = [
            getattr(warehouse, name).read() for name in _ROW_COUNT_TABLES.values()
        ]
        count_actions = [
            df.count for df in (*table_dfs, warehouse.scan("gold", SUMMARY_VIEW))
        ]
        report.append((layer, *run_concurrently(spark, count_actions)))
    columns_ddl = ", ".join(
        f"{name} bigint" for name in (*_ROW_COUNT_TABLES, "summary_rows")
    )
    return literal_table(spark, report, f"step string, {columns_ddl}")
