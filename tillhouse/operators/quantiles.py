"""Exact quantiles computed from histograms, without collecting a group's rows in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram: DataFrame, key: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the cumulative and total counts that ``percentile`` and ``median`` require.

    The histogram has one row per key and distinct value, so values should be coarse-grained, such
    as days or cents.
    """
    key_window = Window.partitionBy(*key)
    running_window = key_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return histogram.withColumns(
        {
            "_reached": F.sum(count_col).over(running_window),
            "_total": F.sum(count_col).over(key_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value whose cumulative share reaches ``percent``%."""
    return F.min(
        F.when(F.col("_reached") * 100 >= F.col("_total") * percent, F.col(value_col))
    )


def median(value_col: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values for an even count."""
    upper_median = F.min(
        F.when(F.col("_reached") * 2 > F.col("_total"), F.col(value_col))
    )
    return (percentile(value_col, 50) + upper_median) / 2
