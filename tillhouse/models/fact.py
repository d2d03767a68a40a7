"""The fact table: valid lines with their dimension keys, partitioned by sale day.

Besides ``FACT_COLUMNS`` the table stores ``sale_day``, the partition column; ``_ingested_at``,
which orders versions of a line; and the title-cased ``aisle``, which distinguishes products whose
names and aisles concatenate to the same key.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import INGESTION_ORDER, MEASURE_COLUMNS
from tillhouse.jobs import job
from tillhouse.models.dimensions import (
    NATURAL_KEYS,
    Dimensions,
    write_dimensions,
    materialize_member_totals,
)
from tillhouse.models.lines import (
    current_lines,
    has_valid_amount,
    transaction_key,
    filter_valid_lines,
    with_sale_day,
)
from tillhouse.models.members import derive_member, with_dimension_members
from tillhouse.models.staging import read_staged
from tillhouse.operators.sizing import repartition_if_small
from tillhouse.operators.upsert import UpsertStats, after, read_watermark, upsert
from tillhouse.sources.scratch import tidy_scratch
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

KEYS = ("transaction_key", "customer_key", "store_key", "product_key")
FACT_COLUMNS = (*KEYS, "transaction_date", *MEASURE_COLUMNS, "ingestion_date")

# Merge keys for fact upserts. Lines whose values concatenate to the same string collide on
# ``transaction_key``, but differ in one of the other columns of ``LINE_MERGE_KEY``.
TRANSACTION_MERGE_KEY = ("transaction_key",)
LINE_MERGE_KEY = (
    *TRANSACTION_MERGE_KEY,
    "customer_key",
    "store_key",
    "transaction_date",
    "aisle",
)


def fact_rows(
    staged: DataFrame,
    dimensions: Dimensions | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Build one fact row per valid staged row, duplicates included, with keys from ``dimensions``.

    Without ``dimensions``, keys are derived to match the next dimension rebuild. Pass the member
    ``totals`` that the dimensions were built from to avoid scanning the rows for their spellings.
    """
    if dimensions is None:
        return _to_fact_rows(
            _with_derived_members(repartition_if_small(filter_valid_lines(staged)))
        )
    return _to_fact_rows(
        with_dimension_members(staged, totals, **dimensions._asdict()).filter(
            has_valid_amount()
        )
    )


def current_facts(staged: DataFrame) -> DataFrame:
    """Build fact rows from each line's latest valid version, computing keys after deduplication."""
    return _to_fact_rows(_with_derived_members(current_lines(staged)))


def upsert_facts(
    warehouse: Warehouse,
    facts: DataFrame,
    key: Sequence[str] = TRANSACTION_MERGE_KEY,
    *,
    repeatable: bool = False,
) -> UpsertStats:
    """Upsert rows into the fact table. An older version never overwrites a newer one."""
    stats = upsert(
        warehouse.fact,
        facts,
        key,
        INGESTION_ORDER,
        "ingestion_date",
        repeatable=repeatable,
    )
    log.info("%s took %s", warehouse.fact.name, stats)
    return stats


@tidy_scratch()
def load_new_facts(
    warehouse: Warehouse,
    staged: DataFrame,
    dimensions: Dimensions,
    totals: DataFrame | None = None,
    key: Sequence[str] = TRANSACTION_MERGE_KEY,
) -> UpsertStats:
    """Upsert the rows ingested after the fact table's watermark, or all rows if it has none.

    The watermark is the latest ingestion date, so a second load on that date is not picked up
    until the next day's extract.
    """
    staged = after(
        staged, "ingestion_date", read_watermark(warehouse.fact, "ingestion_date")
    )
    return upsert_facts(
        warehouse, fact_rows(staged, dimensions, totals), key, repeatable=True
    )


@job
def fact_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load every valid raw row into a new fact table, keeping rows with duplicate keys."""
    warehouse = warehouse or Warehouse.scratch(spark)
    staged = read_staged(spark, data_dir)
    totals = materialize_member_totals(staged)
    facts = fact_rows(staged, write_dimensions(warehouse, totals), totals)
    return warehouse.fact.replace(facts).select(*FACT_COLUMNS)


@job
def fact_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    catch_up_from: date = date(2025, 3, 17),
) -> DataFrame:
    """Load the fact table from the log before ``catch_up_from``, then upsert the rest."""
    warehouse = warehouse or Warehouse.scratch(spark)
    staged = read_staged(spark, data_dir)
    totals = materialize_member_totals(staged)
    dimensions = write_dimensions(warehouse, totals)
    for snapshot in (staged.filter(F.col("ingestion_date") < catch_up_from), staged):
        load_new_facts(warehouse, snapshot, dimensions, totals)
    return warehouse.fact.read().select(*FACT_COLUMNS)


def _with_derived_members(lines: DataFrame) -> DataFrame:
    return lines.withColumns({kind: derive_member(kind) for kind in NATURAL_KEYS})


def _to_fact_rows(lines: DataFrame) -> DataFrame:
    keys = {f"{kind}_key": F.col(kind)[f"{kind}_key"] for kind in NATURAL_KEYS}
    keyed_lines = with_sale_day(lines).withColumns(
        {"transaction_key": transaction_key(), **keys}
    )
    return keyed_lines.select(
        *FACT_COLUMNS, "_ingested_at", "product.aisle", "sale_day"
    )
