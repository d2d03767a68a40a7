"""Checks for revenue that the fact table may overcount because of its key and upsert logic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import INGESTION_ORDER, LINE_KEY, LINE_KEY_BY_TIME
from tillhouse.functions.money import cents, difference
from tillhouse.functions.text import standardize_names
from tillhouse.jobs import job
from tillhouse.models.lines import (
    current_lines,
    has_valid_amount,
    has_references,
    transaction_key,
)
from tillhouse.models.staging import read_staged


def find_retracted_facts(staged: DataFrame) -> DataFrame:
    """Return fact rows whose latest load contained only negative or null amounts for that line.

    These corrections are rejected before the upsert, so the fact table keeps the stale amount.
    """
    version = F.struct(*INGESTION_ORDER)
    lines = (
        staged.filter(has_references())
        .groupBy(*LINE_KEY_BY_TIME)
        .agg(
            F.max(F.when(has_valid_amount(), version)).alias("held"),
            F.max(version).alias("last"),
        )
    )
    return lines.filter(F.col("last._ingested_at") > F.col("held._ingested_at")).select(
        transaction_key().alias("transaction_key"),
        *LINE_KEY,
        F.col("held.final_amount").alias("fact_amount"),
        F.col("held._ingested_at").alias("loaded_at"),
        F.col("last.final_amount").alias("corrected_amount"),
        F.col("last._ingested_at").alias("corrected_at"),
    )


def find_spelling_duplicates(staged: DataFrame) -> DataFrame:
    """Return sales duplicated in the fact table because of inconsistent name spellings.

    ``surplus_amount`` is the total amount of the duplicate rows, excluding the latest one.
    """
    sales = (
        standardize_names(current_lines(staged))
        .groupBy(*LINE_KEY_BY_TIME)
        .agg(
            F.count("*").alias("fact_count"),
            F.sum("final_amount").alias("amount"),
            F.max(F.struct(*INGESTION_ORDER))["final_amount"].alias("newest_amount"),
        )
    )
    return sales.filter(F.col("fact_count") > 1).select(
        *LINE_KEY,
        "fact_count",
        cents("amount").alias("net_amount"),
        cents(difference(F.col("amount"), F.col("newest_amount"))).alias(
            "surplus_amount"
        ),
    )


@job
def stale_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fact rows that the source has since retracted; their sale dates need a backfill."""
    return find_retracted_facts(read_staged(spark, data_dir))


@job
def double_counted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sales that the summary double-counts because their keys differ in case."""
    return find_spelling_duplicates(read_staged(spark, data_dir))
