"""Maintain a replica of the source table by upserting extracts on the line key."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.columns import (
    INGESTION_ORDER,
    LINE_KEY,
    LINE_KEY_BY_TIME,
    MEASURE_COLUMNS,
)
from tillhouse.jobs import job
from tillhouse.models.lines import with_sale_day
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.upsert import merge
from tillhouse.sources.inputs import RAW_LOG, SOURCE_TABLE, read_input
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@job
def merge_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    refuse_repeats: bool = False,
) -> DataFrame:
    """Upsert the source table into ``source_lines`` and return each line's merge action.

    The target is initialised with the latest record of each line in the raw log, valid or not. With
    ``refuse_repeats``, duplicate keys in the source raise an error and leave the target unchanged.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.table("silver", "source_lines", "sale_day")
    if not target.exists():
        raw = read_input(spark, data_dir, RAW_LOG).select(*LINE_KEY, *INGESTION_ORDER)
        target.replace(
            _to_storage_schema(latest_per_key(raw, LINE_KEY_BY_TIME, INGESTION_ORDER))
        )

    batch = _to_storage_schema(read_input(spark, data_dir, SOURCE_TABLE))
    stats, actions = merge(
        target, batch, LINE_KEY_BY_TIME, MEASURE_COLUMNS, refuse_repeats=refuse_repeats
    )
    log.info("%s took %s", target.name, stats)
    return actions.select(*LINE_KEY, *MEASURE_COLUMNS, "merge_action")


def _to_storage_schema(lines: DataFrame) -> DataFrame:
    return with_sale_day(lines.select(*LINE_KEY, *MEASURE_COLUMNS))
