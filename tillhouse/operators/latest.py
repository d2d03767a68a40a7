"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Nulls sort lowest.

    Null keys are grouped like any other key. The remaining columns break ties, so the result is
    independent of input order. ``aggregates`` are computed per key in the same pass.

    Uses an aggregation instead of a ranking window, so each task shuffles only one row per key,
    even for hot keys.
    """
    tiebreak_cols = [name for name in rows.columns if name not in (*key, *order)]
    latest = rows.groupBy(*key).agg(
        F.max(F.struct(*order, *tiebreak_cols)).alias("_latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest.select(*key, "_latest.*", *aggregates).select(
        *rows.columns, *aggregates
    )
