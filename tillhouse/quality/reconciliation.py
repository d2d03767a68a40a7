"""Reconciliation between layers: source against raw log, and raw log against fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import LINE_KEY, MEASURE_COLUMNS, SOURCE_COLUMNS
from tillhouse.functions.money import difference, sum_or_zero
from tillhouse.jobs import job
from tillhouse.models.lines import current_lines, is_valid
from tillhouse.models.staging import read_staged
from tillhouse.sources.inputs import RAW_LOG, SOURCE_TABLE, read_input


def reconcile_row_counts(staged: DataFrame) -> DataFrame:
    """Split each ingestion date's row counts and amounts into rejected, superseded and current."""
    ingested = staged.withColumn(
        "fate", F.when(is_valid(), "valid").otherwise("rejected")
    )
    current = current_lines(staged).withColumn("fate", F.lit("fact"))
    status = F.col("fate")
    amount = F.col("final_amount")
    filters = {name: status == name for name in ("rejected", "valid", "fact")}
    filters["raw"] = status != "fact"
    row_counts = {name: F.count_if(condition) for name, condition in filters.items()}
    amounts = {
        name: sum_or_zero(F.when(condition, amount))
        for name, condition in filters.items()
    }
    row_counts["superseded"] = row_counts["valid"] - row_counts["fact"]
    amounts["superseded"] = difference(amounts["valid"], amounts["fact"])

    categories = ("raw", "rejected", "superseded", "fact")
    return (
        ingested.unionByName(current)
        .groupBy("ingestion_date")
        .agg(
            *(row_counts[name].alias(f"{name}_rows") for name in categories),
            *(amounts[name].alias(f"{name}_amount") for name in categories),
        )
    )


def find_mismatched_lines(source: DataFrame, raw: DataFrame) -> DataFrame:
    """Return lines whose source rows differ from the rows in that line's latest load.

    Rows are compared as multisets by counting each distinct record, so a line may have any number
    of rows.
    """
    record_cols = [*LINE_KEY, "transaction_id", *MEASURE_COLUMNS]
    ingested_at = F.col("_ingested_at")
    row_count = F.col("count")
    record_counts = (
        source.select(*SOURCE_COLUMNS)
        .unionByName(raw.select(*SOURCE_COLUMNS, ingested_at), allowMissingColumns=True)
        .groupBy(*record_cols, ingested_at)
        .count()
        .groupBy(*record_cols)
        .agg(
            F.sum(F.when(ingested_at.isNull(), row_count).otherwise(0)).alias(
                "source_rows"
            ),
            F.coalesce(F.max_by(row_count, ingested_at), F.lit(0)).alias("loaded_rows"),
            F.max(ingested_at).alias("_ingested_at"),
        )
    )
    # A record is in the line's latest load if and only if that is also the record's latest load.
    line_counts = (
        record_counts.groupBy(*LINE_KEY, ingested_at)
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("loaded_rows").alias("loaded_rows"),
            F.sum(F.least("source_rows", "loaded_rows")).alias("common_rows"),
        )
        .groupBy(*LINE_KEY)
        .agg(
            F.sum("source_rows").alias("source_rows"),
            *(
                F.coalesce(F.max_by(name, ingested_at), F.lit(0)).alias(name)
                for name in ("loaded_rows", "common_rows")
            ),
        )
    )
    status = (
        F.when(F.col("loaded_rows") == 0, "not_loaded")
        .when(F.col("source_rows") == 0, "gone_from_source")
        .otherwise("differs")
    )
    return line_counts.filter(
        F.col("common_rows") < F.greatest("source_rows", "loaded_rows")
    ).select(*LINE_KEY, status.alias("status"), "source_rows", "loaded_rows")


@job
def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts between the raw log and fact table per ingestion date."""
    return reconcile_row_counts(read_staged(spark, data_dir))


@job
def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lines inserted, deleted or updated in the source since they were last loaded."""
    source, raw = (
        read_input(spark, data_dir, name) for name in (SOURCE_TABLE, RAW_LOG)
    )
    return find_mismatched_lines(source, raw)
