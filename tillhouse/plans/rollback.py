"""Roll back all loads from a bad ingestion day."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import cents_or_zero
from tillhouse.ingestion.extracts import adopt_raw_log
from tillhouse.jobs import job
from tillhouse.models.digest import refresh_dimensions
from tillhouse.models.fact import LINE_MERGE_KEY, current_facts
from tillhouse.models.lines import with_sale_day
from tillhouse.models.staging import rebuild_staging
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.plans.refresh import rebuild_models
from tillhouse.sources.partitions import in_partitions, get_partition_values
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def roll_back_ingestion_day(warehouse: Warehouse, day: date) -> DataFrame:
    """Remove an ingestion day from the raw log and repair the staging, dimension and fact tables.

    Each fact row ingested that day reverts to its line's latest remaining record, or is deleted if
    there is none. Other fact rows are unchanged, as is the history, which records past snapshots.
    Idempotent, and safe to retry after a failure. Returns the changes per sale day.
    """
    fact = warehouse.fact
    ingested_on_day = F.col("ingestion_date") == day
    withdrawn = with_sale_day(warehouse.staging.read_partitions([day])).groupBy(
        "sale_day"
    )
    before = _union_by_name(
        withdrawn.agg(F.count("*").alias("withdrawn_rows")),
        fact.read()
        .groupBy("sale_day")
        .agg(
            F.count("*").alias("facts_before"),
            F.count_if(ingested_on_day).alias("facts_affected"),
            F.sum("final_amount").alias("revenue_before"),
        ),
    )
    before = materialize(before, "before-rollback")

    warehouse.raw.withdraw(day)
    rebuild_staging(warehouse)
    refresh_dimensions(warehouse)
    staged = with_sale_day(warehouse.staging.read())
    if sale_days := get_partition_values(
        before.filter("facts_affected > 0"), "sale_day"
    ):
        existing = fact.read_partitions(sale_days)
        merge_key = F.struct(*LINE_MERGE_KEY)
        affected_keys = existing.filter(ingested_on_day).select(
            merge_key.alias("_line")
        )
        candidates = staged.filter(in_partitions("sale_day", sale_days))
        previous = current_facts(
            _prefilter_by_sale_time(candidates, existing.filter(ingested_on_day))
        )
        reverted = materialize(
            previous.join(affected_keys, merge_key == F.col("_line"), "left_semi"),
            "facts",
        )
        repaired = existing.filter(~ingested_on_day).unionByName(reverted)
        fact.replace_partitions(repaired, sale_days, watermark=None)
    return _summarise_changes(before, staged, fact.read())


@job
def load_rollback(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    day: date = date(2025, 2, 8),
) -> DataFrame:
    """Roll back the loads of one ingestion day and report the changes per sale day.

    If the fact table doesn't exist, the warehouse is first built from the raw log.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.fact.exists():
        adopt_raw_log(warehouse, data_dir)
        rebuild_models(warehouse)
    return roll_back_ingestion_day(warehouse, day)


def _prefilter_by_sale_time(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Semi-join ``lines`` to the sale times in ``facts`` if those are small enough to broadcast."""
    sale_times = materialize(
        facts.select(F.col("transaction_date").alias("_time")).distinct(), "times"
    )
    if not fits_broadcast(sale_times):
        return lines
    return lines.join(
        sale_times, F.col("transaction_date").eqNullSafe(F.col("_time")), "left_semi"
    )


def _summarise_changes(
    before: DataFrame, staged: DataFrame, facts: DataFrame
) -> DataFrame:
    metrics = _union_by_name(
        before,
        staged.groupBy("sale_day").agg(F.count("*").alias("staged_rows")),
        facts.groupBy("sale_day").agg(
            F.count("*").alias("fact_rows"),
            F.sum("final_amount").alias("revenue_after"),
        ),
    )
    sums = (F.sum(name).alias(name) for name in metrics.columns if name != "sale_day")
    removed_count = F.col("facts_before") - F.col("fact_rows")
    return (
        metrics.groupBy("sale_day")
        .agg(*sums)
        .fillna(0)
        .select(
            "sale_day",
            "withdrawn_rows",
            "staged_rows",
            (F.col("facts_affected") - removed_count).alias("facts_reverted"),
            removed_count.alias("facts_removed"),
            "fact_rows",
            *(
                cents_or_zero(name).alias(name)
                for name in ("revenue_before", "revenue_after")
            ),
        )
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
