"""Row-level data quality checks that return the failing records for remediation."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import AMOUNT_COLUMNS, DESCRIPTOR_COLUMNS, SOURCE_COLUMNS
from tillhouse.functions.money import MONEY_TYPE, cents
from tillhouse.functions.text import concat_matching_names
from tillhouse.jobs import job
from tillhouse.models.dimensions import NATURAL_KEYS
from tillhouse.models.lines import REFERENCES, is_valid, transaction_key
from tillhouse.models.sales import totals_by
from tillhouse.models.staging import read_staged
from tillhouse.sources.inputs import RAW_LOG, SOURCE_TABLE, read_input
from tillhouse.sources.warehouse import Warehouse


def find_rows_with_nulls(df: DataFrame, *required: str) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns in ``null_columns``."""
    null_checks = {name: F.col(name).isNull() for name in required}
    incomplete = df.filter(reduce(or_, null_checks.values()))
    return incomplete.withColumn("null_columns", concat_matching_names(null_checks))


def repeated_keys(staged: DataFrame) -> DataFrame:
    """Return transaction keys that appear in more than one valid row.

    ``max_rows_in_load`` above 1 means the key was duplicated within a single extract, rather than
    just redelivered in a later load.
    """
    return (
        staged.filter(is_valid())
        .groupBy(transaction_key().alias("transaction_key"), "_ingested_at")
        .count()
        .groupBy("transaction_key")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("load_count"),
            F.max("count").alias("max_rows_in_load"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_unknown_members(source: DataFrame, raw: DataFrame) -> DataFrame:
    """Return customers, stores and products referenced in ``source`` but missing from ``raw``."""
    combined = source.withColumn("known", F.lit(0)).unionByName(
        raw.withColumn("known", F.lit(1)), allowMissingColumns=True
    )

    def find_missing_members(dimension: str) -> DataFrame:
        key_cols = NATURAL_KEYS[dimension]
        members = totals_by(combined.dropna(subset=key_cols), key_cols, known="known")
        return members.filter(F.col("known") == 0).select(
            F.lit(dimension).alias("dimension"),
            F.col(key_cols[0]).cast("string").alias("member"),
            (
                F.col("aisle") if "aisle" in key_cols else F.lit(None).cast("string")
            ).alias("aisle"),
            F.col("line_count").alias("orphan_rows"),
        )

    return reduce(DataFrame.unionByName, map(find_missing_members, NATURAL_KEYS))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return raw rows rejected from the fact table, each with the first matching ``reason``."""
    amount = F.col("final_amount")
    reject_rules = {
        **{reason: F.col(name).isNull() for name, reason in REFERENCES.items()},
        "no_amount": amount.isNull(),
        # Check the staged amount, as the fact table does: tiny negative float errors round to zero.
        "negative_amount": (amount < 0) & (amount.cast(MONEY_TYPE) < 0),
    }
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in reject_rules.items())
    )
    return raw.filter(reduce(or_, reject_rules.values())).withColumn("reason", reason)


def find_amount_mismatches(lines: DataFrame) -> DataFrame:
    """Return lines violating total = price x quantity or final = total - discount by over 0.01."""
    quantity, price, total, discount, final = (
        F.col(name) for name in ("quantity", *AMOUNT_COLUMNS)
    )

    def compute_total_gap(factor_type: str, total_type: str) -> Column:
        expected_total = F.try_multiply(
            price.try_cast(factor_type), quantity.try_cast(factor_type)
        )
        return cents(total.try_cast(total_type) - expected_total)

    # Spark only preserves the full scale if the result fits in 38 digits, so narrow the operands.
    # Values that overflow the narrower type have few decimal places to lose.
    exact_total_gap = compute_total_gap("decimal(18,9)", "decimal(28,9)")
    final_dec, discount_dec, total_dec = (
        c.cast("decimal(36,9)") for c in (final, discount, total)
    )
    gaps = {
        "total_gap": F.coalesce(
            exact_total_gap, compute_total_gap(MONEY_TYPE, MONEY_TYPE)
        ),
        "final_gap": cents(final_dec + discount_dec - total_dec),
    }
    # Pre-filter with doubles, which are much faster and precise enough at typical magnitudes.
    approx_gap = F.greatest(
        F.abs(total - price * quantity), F.abs(final + discount - total)
    )
    magnitude = F.greatest(*map(F.abs, (quantity, price, total, discount, final)))
    candidates = lines.filter((approx_gap > 0.01) | (magnitude > 1e6))
    return candidates.withColumns(gaps).filter(
        "greatest(abs(total_gap), abs(final_gap)) > 0.01"
    )


@job
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw rows with a null transaction ID, customer, store, timestamp, aisle or product."""
    raw = read_input(spark, data_dir, RAW_LOG).select(
        *DESCRIPTOR_COLUMNS, "_ingested_at"
    )
    return find_rows_with_nulls(raw, *DESCRIPTOR_COLUMNS)


@job
def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transaction keys that would be duplicated in a full load of the fact table."""
    return repeated_keys(read_staged(spark, data_dir))


@job
def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers, stores and products that the next extract will add to the dimensions."""
    source, raw = (
        read_input(spark, data_dir, name) for name in (SOURCE_TABLE, RAW_LOG)
    )
    return find_unknown_members(source, raw)


@job
def check_amount_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw rows with inconsistent amounts and the size of each discrepancy."""
    return find_amount_mismatches(read_input(spark, data_dir, RAW_LOG)).select(
        "transaction_id",
        "store_name",
        "product_name",
        "_ingested_at",
        "total_gap",
        "final_gap",
    )


@job
def fact_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write raw rows rejected from the fact table to a quarantine table, with the reason."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw = read_input(spark, data_dir, RAW_LOG).select(*SOURCE_COLUMNS, "_ingested_at")
    return warehouse.table("silver", "quarantined_fact_rows").replace(
        rejected_rows(raw)
    )
