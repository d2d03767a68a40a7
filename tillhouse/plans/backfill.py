"""Backfill sale days from the source. This is the only way to delete voided lines from the fact table."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import cents_or_zero
from tillhouse.functions.times import list_dates_inclusive, timestamp_literal, utc_now
from tillhouse.ingestion.extracts import stamp
from tillhouse.ingestion.table_list import TRANSACTIONS
from tillhouse.jobs import job
from tillhouse.models.fact import current_facts
from tillhouse.models.staging import read_staged, stage
from tillhouse.operators.upsert import high_watermark
from tillhouse.sources.inputs import SOURCE_TABLE, read_input
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def backfill_days(
    warehouse: Warehouse, source_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Overwrite the fact partitions from ``first_day`` through ``last_day`` with source data.

    Returns row counts and revenue per sale day, before and after. Backfilled rows reuse the fact
    table's latest ingestion timestamp, so its watermark can't advance past unprocessed loads.
    """
    if first_day > last_day:
        raise ValueError(f"the range from {first_day} to {last_day} is empty")
    days = list_dates_inclusive(first_day, last_day)
    fact = warehouse.fact
    latest_ingested_at = (
        high_watermark(fact.read(), "_ingested_at").first()[0] or utc_now()
    )

    start = timestamp_literal(datetime.combine(first_day, time.min))
    end = timestamp_literal(datetime.combine(last_day, time.max))
    extract = stage(stamp(source_df, TRANSACTIONS, latest_ingested_at))
    reloaded = current_facts(
        extract.filter(F.col("transaction_date").between(start, end))
    )
    reloaded = materialize(reloaded, "reloaded")

    in_range = F.coalesce(F.col("sale_day").between(first_day, last_day), F.lit(False))
    report = _summarise_changed_days(fact.read_partitions(days), reloaded).unionByName(
        _summarise_unchanged_days(fact.read().filter(~in_range))
    )
    report = materialize(report, "backfill-report")
    fact.replace_partitions(reloaded, days, watermark=None)
    return report


@job
def fact_day_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_day: date = date(2025, 2, 3),
    last_day: date = date(2025, 2, 9),
) -> DataFrame:
    """Backfill a range of sale days from the source table and report the changes per day.

    If the fact table doesn't exist, it is first built from the raw log.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.fact.exists():
        warehouse.fact.replace(current_facts(read_staged(spark, data_dir)))
    return backfill_days(
        warehouse, read_input(spark, data_dir, SOURCE_TABLE), first_day, last_day
    )


def _summarise_changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    join_keys = ["sale_day", "transaction_key", "aisle"]
    old = before.select(*join_keys, F.col("final_amount").alias("old"))
    new = after.select(*join_keys, F.col("final_amount").alias("new"))
    return (
        old.join(new, join_keys, "full")
        .groupBy("sale_day")
        .agg(
            F.count("old").alias("rows_before"),
            F.count("new").alias("rows_after"),
            F.count_if(F.col("new").isNull()).alias("rows_deleted"),
            cents_or_zero(F.sum("old")).alias("revenue_before"),
            cents_or_zero(F.sum("new")).alias("revenue_after"),
        )
    )


def _summarise_unchanged_days(facts: DataFrame) -> DataFrame:
    row_count = F.count("*")
    revenue = cents_or_zero(F.sum("final_amount"))
    return facts.groupBy("sale_day").agg(
        row_count.alias("rows_before"),
        row_count.alias("rows_after"),
        F.lit(0).cast("bigint").alias("rows_deleted"),
        revenue.alias("revenue_before"),
        revenue.alias("revenue_after"),
    )
