"""Global row numbers and running sums without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

# Number of low bits in ``monotonically_increasing_id`` that hold the row index within a partition.
_ROW_BITS = 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    row_number_col: str,
    **running_sums: str,
) -> DataFrame:
    """Add a global 1-based row number as ``row_number_col``. ``order`` should have no ties.

    Each keyword argument adds a running sum of the named column, including the current row.

    Rows are range-partitioned, sorted and materialized so that partition boundaries can't change.
    Per-partition totals are collected to the driver, and the totals of preceding partitions are
    added as offsets to each partition's local row numbers and sums.
    """
    local_row_number = (
        F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1) + 1
    )
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_place": local_row_number}
    )
    sorted_df = materialize(sorted_df, "ranges")

    totals = sorted_df.groupBy("_range").agg(
        F.count("*").alias(row_number_col),
        *(F.sum(column).alias(name) for name, column in running_sums.items()),
    )
    dtypes = dict(totals.dtypes)
    totals_by_partition = {row["_range"]: row.asDict() for row in totals.collect()}

    def partition_offset(name: str) -> Column:
        partition_ids = range(max(totals_by_partition, default=0))
        subtotals = (
            totals_by_partition.get(pid, {}).get(name) or 0 for pid in partition_ids
        )
        offsets = F.lit(list(accumulate(subtotals, initial=0)))
        return F.get(offsets.cast(f"array<{dtypes[name]}>"), "_range")

    window = Window.partitionBy("_range").orderBy("_place")
    columns = {row_number_col: partition_offset(row_number_col) + F.col("_place")}
    for name, column in running_sums.items():
        columns[name] = partition_offset(name) + F.coalesce(
            F.sum(column).over(window), F.lit(0)
        )
    return sorted_df.withColumns(columns).drop("_range", "_place")


def distinct_with_next_value(df: DataFrame, column: str, next_col: str) -> DataFrame:
    """Pair each distinct value of ``column`` with the next greater one, or null for the last."""
    values = number_rows(df.select(column).distinct(), [column], "_number")
    shifted = values.select(
        (F.col("_number") - 1).alias("_number"), F.col(column).alias(next_col)
    )
    return values.join(shifted, "_number", "left").drop("_number")
