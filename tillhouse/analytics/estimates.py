"""Approximate aggregations using bounded-size sketches and samples."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE, cents_or_zero, safe_divide
from tillhouse.functions.text import standardize_names
from tillhouse.jobs import job
from tillhouse.models.sales import read_sales
from tillhouse.operators.pairs import pair_blocks
from tillhouse.sources.inputs import RAW_LOG, SOURCE_TABLE, read_input
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

# Distinct counts from sketches of 2 ** 14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# With this many counters, the error in a frequent value's count is below 0.05% of the row count.
FREQUENT_VALUE_COUNTERS = 6_000

_SKETCHES_PER_BLOCK = 8
_MERGE_FAN_IN = 64


def customer_sketches(sales_df: DataFrame) -> DataFrame:
    """Return the line count and a mergeable HyperLogLog customer ``sketch`` per store and week."""
    partial_sketches_df = sales_df.groupBy("store_name", "week_start").agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
    )
    return (
        standardize_names(partial_sketches_df)
        .groupBy("store_name", "week_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )


def roll_up_customer_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and week, per store, per week and overall."""
    return sketches_df.cube("store_name", "week_start").agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_estimate"),
    )


def estimate_line_value_quantiles(sales_df: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of line values per store and aisle."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "final_amount", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        standardize_names(sales_df)
        .groupBy("store_name", "aisle")
        .agg(
            F.count("*").alias("line_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def find_heavy_hitters(lines_df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find customers, stores and products in at least ``min_share`` of a column's non-null rows.

    The sketch never underestimates, so there are no false negatives. Values just below the
    threshold may appear as false positives.
    """
    values_df = lines_df.select(
        F.col("customer_id").cast("string"),
        *(F.lower(name).alias(name) for name in ("store_name", "product_name")),
    ).unpivot([], None, "column_name", "member")
    sketch = F.expr(f"approx_top_k_accumulate(member, {FREQUENT_VALUE_COUNTERS})")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {FREQUENT_VALUE_COUNTERS})")
    top_k = F.expr(f"approx_top_k_estimate(sketch, {2 * math.ceil(1 / min_share)})")
    # Merge sketches in two stages so that no task receives one from every other task.
    return (
        values_df.filter(F.col("member").isNotNull())
        .withColumn("branch", F.spark_partition_id() % _MERGE_FAN_IN)
        .groupBy("column_name", "branch")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy("column_name")
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("rows"))
        .select("column_name", "rows", F.inline(top_k))
        .filter(F.col("count") / F.col("rows") >= min_share)
        .select(
            "column_name",
            F.col("item").alias("member"),
            F.col("count").alias("row_estimate"),
        )
    )


def estimate_aisle_overlap(sales_df: DataFrame) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of aisles.

    Sales are scanned once to build a theta sketch per aisle; only the sketches are paired.
    """
    sketch = F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("sketch")
    merged_sketch = F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch")
    partial_sketches_df = sales_df.groupBy("aisle").agg(sketch)
    aisles_df = materialize(
        standardize_names(partial_sketches_df).groupBy("aisle").agg(merged_sketch),
        "aisles",
    )

    block_count = F.lit(aisles_df.count() // _SKETCHES_PER_BLOCK + 1)
    blocks_df = aisles_df.groupBy(
        F.pmod(F.hash("aisle"), block_count).alias("block")
    ).agg(
        block_count.alias("block_count"),
        F.collect_list(F.struct("aisle", "sketch")).alias("members"),
    )
    union_count = F.theta_sketch_estimate(
        F.theta_union("a.sketch", "b.sketch", SKETCH_BITS)
    )
    intersection_count = F.theta_sketch_estimate(
        F.theta_intersection("a.sketch", "b.sketch")
    )
    return pair_blocks(blocks_df, []).select(
        F.col("a.aisle").alias("aisle_a"),
        F.col("b.aisle").alias("aisle_b"),
        union_count.alias("either_estimate"),
        F.least(intersection_count, union_count).alias("both_estimate"),
    )


def sample_receipts(lines_df: DataFrame, per_store: int = 20) -> DataFrame:
    """Sample the receipts with the smallest hashes in each store and add their sampling weight."""
    lines_df = lines_df.filter(
        F.col("transaction_id").isNotNull() & F.col("store_name").isNotNull()
    )
    receipts_df = (
        standardize_names(lines_df)
        .groupBy("store_name", "transaction_id")
        .agg(
            F.count("*").alias("line_count"),
            cents_or_zero(F.sum(F.col("final_amount").cast(MONEY_TYPE))).alias(
                "net_amount"
            ),
        )
    )
    receipts_df = materialize(receipts_df, "receipts")
    weight = safe_divide(F.count("*"), F.least(F.count("*"), F.lit(per_store)))
    # Spark applies the rank limit before the shuffle, so no task receives all receipts for a store.
    hash_window = Window.partitionBy("store_name").orderBy(
        F.md5("transaction_id"), "transaction_id"
    )
    return (
        receipts_df.withColumn("draw", F.row_number().over(hash_window))
        .filter(F.col("draw") <= per_store)
        .drop("draw")
        .join(
            receipts_df.groupBy("store_name").agg(weight.alias("sample_weight")),
            "store_name",
        )
    )


@job
def approx_distinct_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write customer sketches per store and week, then roll them up to estimate distinct counts."""
    table = (warehouse or Warehouse.scratch(spark)).table("gold", "customer_sketches")
    return roll_up_customer_sketches(
        table.replace(customer_sketches(read_sales(spark, data_dir)))
    )


@job
def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 line value for each store and aisle."""
    return estimate_line_value_quantiles(read_sales(spark, data_dir, dated=False))


@job
def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the raw log, such as house loyalty cards, in one pass with fixed memory."""
    return find_heavy_hitters(read_input(spark, data_dir, RAW_LOG))


@job
def approx_aisle_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer overlap between each pair of aisles."""
    return estimate_aisle_overlap(read_sales(spark, data_dir, dated=False))


@job
def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic audit sample of 20 complete receipts per store."""
    return sample_receipts(read_input(spark, data_dir, SOURCE_TABLE))
