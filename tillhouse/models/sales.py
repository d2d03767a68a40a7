"""Sales for analytics: the valid lines of the source table, including duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE, cents
from tillhouse.functions.text import standardize_names
from tillhouse.functions.times import week_start
from tillhouse.models.lines import filter_valid_lines, with_sale_day
from tillhouse.sources.inputs import SOURCE_TABLE, read_input


def to_sales(lines: DataFrame, *, dated: bool = True) -> DataFrame:
    """Return the valid lines with ``sale_day``, ``week_start`` and the exact net ``amount``.

    Lines with a null ``transaction_date`` are dropped unless ``dated`` is false. Names are not
    standardized.
    """
    valid_lines = filter_valid_lines(lines)
    if dated:
        valid_lines = valid_lines.filter(F.col("transaction_date").isNotNull())
    return with_sale_day(valid_lines).withColumns(
        {
            "week_start": week_start("sale_day"),
            "amount": F.col("final_amount").cast(MONEY_TYPE),
        }
    )


def read_sales(spark: SparkSession, data_dir: str, *, dated: bool = True) -> DataFrame:
    """Read sales from the source table in ``data_dir``."""
    return to_sales(read_input(spark, data_dir, SOURCE_TABLE), dated=dated)


def totals_by(
    lines: DataFrame, group_cols: Sequence[str], **sums: Column | str
) -> DataFrame:
    """Aggregate ``line_count`` and the given sums by ``group_cols``, with names title-cased.

    Lines are pre-aggregated by raw spelling, so that far fewer rows need title-casing.
    """
    partial_totals = lines.groupBy(*group_cols).agg(
        F.count("*").alias("line_count"),
        *(F.sum(value).alias(name) for name, value in sums.items()),
    )
    # Always true, but stops Spark from optimizing away the pre-aggregation if no total is used.
    partial_totals = partial_totals.filter(F.col("line_count") > 0)
    final_sums = (F.sum(name).alias(name) for name in ("line_count", *sums))
    return standardize_names(partial_totals).groupBy(*group_cols).agg(*final_sums)


def revenue_by(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``line_count`` and ``net_revenue`` by ``group_cols``.

    Revenue is rounded to cents and names are title-cased.
    """
    totals = totals_by(sales, group_cols, net_revenue="amount")
    return totals.withColumn("net_revenue", cents("net_revenue"))
