"""The nightly refresh pipeline, from the source tables to the sales summary."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.columns import INGESTION_ORDER, LINE_KEY_BY_TIME
from tillhouse.functions.times import to_naive_utc, utc_now
from tillhouse.history.snapshots import record_snapshot
from tillhouse.ingestion.extracts import SOURCE_TABLES, adopt_raw_log, load_table
from tillhouse.ingestion.table_list import TRANSACTIONS, TableSpec
from tillhouse.jobs import job
from tillhouse.models.digest import refresh_dimensions
from tillhouse.models.dimensions import read_dimensions
from tillhouse.models.fact import LINE_MERGE_KEY, current_facts, load_new_facts
from tillhouse.models.lines import filter_valid_lines
from tillhouse.models.staging import rebuild_staging
from tillhouse.models.summary import publish_summary
from tillhouse.operators.dealing import repartition_by_key
from tillhouse.operators.upsert import UpsertStats, high_watermark
from tillhouse.plans.run_log import RunLog
from tillhouse.sources.inputs import RAW_LOG, Source, folder_source, read_input
from tillhouse.sources.warehouse import Warehouse


def refresh(
    warehouse: Warehouse,
    source: Source,
    run_at: datetime,
    tables: Sequence[TableSpec] = (TRANSACTIONS,),
    *,
    quarantine: bool = False,
) -> DataFrame:
    """Append an extract of ``tables`` to the raw layer, update every model and return the summary.

    A failure stops the run. Call again with the same ``run_at`` to resume at the failed step;
    completed steps, notably the extract, are skipped. With ``quarantine``, rows that fail type
    conversion in staging are quarantined instead of raising an error, in this and later runs.
    """
    ingest(warehouse, source, run_at, tables)
    return build_models(warehouse, run_at, quarantine=quarantine)


def ingest(
    warehouse: Warehouse, source: Source, run_at: datetime, tables: Sequence[TableSpec]
) -> None:
    """Append an extract of each table not yet loaded by the run at ``run_at``."""
    run_at = to_naive_utc(run_at)
    run_log = RunLog(warehouse, run_at)
    for spec in tables:
        step = f"ingest-{spec.step_no}"
        resume = run_log.started(step)
        run_log.once(
            step, partial(load_table, warehouse, source, spec, run_at, resume=resume)
        )


def model_steps(
    warehouse: Warehouse, run_at: datetime, *, quarantine: bool = False
) -> dict[str, Callable[[], object]]:
    """Return the model build steps in execution order. Each reads only stored tables."""

    def load_fact() -> UpsertStats:
        staged = warehouse.staging.read()
        dimensions = read_dimensions(warehouse)
        return load_new_facts(
            warehouse, staged, dimensions, warehouse.digest.read(), LINE_MERGE_KEY
        )

    def take_snapshot() -> None:
        record_snapshot(warehouse.customer_history, warehouse.customers.read(), run_at)

    return {
        "staging": partial(rebuild_staging, warehouse, quarantine=quarantine),
        "dimensions": partial(refresh_dimensions, warehouse),
        "fact": load_fact,
        "history": take_snapshot,
    }


def build_models(
    warehouse: Warehouse, run_at: datetime, *, quarantine: bool = False
) -> DataFrame:
    """Update the staging, dimension, fact and history tables from the raw log and publish the view."""
    run_log = RunLog(warehouse, to_naive_utc(run_at))
    for step, action in model_steps(warehouse, run_at, quarantine=quarantine).items():
        run_log.once(step, action)
    # Always republish: the view exists only in the catalog, which may not persist across sessions.
    return publish_summary(warehouse)


def rebuild_models(warehouse: Warehouse) -> DataFrame:
    """Fully refresh the staging, dimension and fact tables from the raw log, e.g. after a rule change.

    This adds lines skipped by the fact table's watermark and restores those deleted by backfills.
    The customer history records past snapshots and is left unchanged.
    """
    rebuild_staging(warehouse, full=True)
    refresh_dimensions(warehouse)
    valid_lines = repartition_by_key(
        filter_valid_lines(warehouse.staging.read()), LINE_KEY_BY_TIME, INGESTION_ORDER
    )
    warehouse.fact.replace(current_facts(valid_lines))
    return publish_summary(warehouse)


def bootstrap(warehouse: Warehouse, data_dir: str) -> datetime:
    """Build every layer from the raw log in ``data_dir`` and return the next refresh time."""
    raw = read_input(warehouse.spark, data_dir, RAW_LOG)
    latest_ingested_at = high_watermark(raw, "_ingested_at").first()[
        0
    ] or utc_now() - timedelta(days=1)
    adopt_raw_log(warehouse, data_dir)
    build_models(warehouse, latest_ingested_at)
    return latest_ingested_at + timedelta(days=1)


@job
def daily_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the warehouse from the raw log, run the next nightly refresh and return the summary."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_at = bootstrap(warehouse, data_dir)
    return refresh(warehouse, folder_source(spark, data_dir, SOURCE_TABLES), run_at)
