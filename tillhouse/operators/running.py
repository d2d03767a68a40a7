"""Skew-tolerant running aggregates over time and as-of joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import to_utc_date
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize


def running_aggregate(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    agg_func: Callable[[str], Column],
    *,
    exclusive: bool = False,
    **columns: str,
) -> DataFrame:
    """Compute running aggregates per key, up to and including each row's time. Nulls sort last.

    ``agg_func`` must be able to merge its own partial results, like ``sum`` and ``max``. Each
    keyword argument adds a running aggregate of the named column. ``exclusive`` excludes the
    current row and requires ``(key, time_col)`` to be unique.

    Rows are bucketed by hour to avoid sending all of a key's rows to one task. Each bucket starts
    with a seed row holding the aggregate of all preceding hours.
    """
    input_cols = list(dict.fromkeys(columns.values()))
    bucketed = df.withColumn(
        "_hour",
        F.unix_date(to_utc_date(time_col)).cast("bigint") * 24 + F.hour(time_col),
    )

    preceding_hours = (
        Window.partitionBy(*key)
        .orderBy(F.asc_nulls_last("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        bucketed.groupBy(*key, "_hour")
        .agg(*(agg_func(column).alias(column) for column in input_cols))
        .withColumns(
            {column: agg_func(column).over(preceding_hours) for column in input_cols}
        )
        .withColumn("_carried", F.lit(True))
    )
    window = Window.partitionBy(*key, "_hour").orderBy(
        F.asc_nulls_last("_carried"), F.asc_nulls_last(time_col)
    )
    if exclusive:
        window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: agg_func(column).over(window) for name, column in columns.items()}
        )
        .filter(F.col("_carried").isNull())
        .drop("_hour", "_carried")
    )


def join_as_of(
    df: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    time_col: str,
    change_time_col: str,
) -> DataFrame:
    """Join each row to the latest change for its key at or before the row's time.

    Ties on change time are broken by the greatest values. Rows with no such change, or with a
    null key or time, get nulls. Changes are forward-filled over distinct timestamps only, so each
    row joins to at most one change and the join never fans out.
    """
    value_cols = [
        name for name in changes.columns if name not in (*key, change_time_col)
    ]
    change_events = changes.select(
        *key,
        F.col(change_time_col).alias(time_col),
        F.struct(change_time_col, *value_cols).alias("_change"),
    )
    timeline = (
        df.select(*key, time_col)
        .unionByName(change_events, allowMissingColumns=True)
        .dropna(subset=[*key, time_col])
        .groupBy(*key, time_col)
        .agg(F.max("_change").alias("_change"))
    )
    forward_filled = running_aggregate(
        materialize(timeline, "moments"), key, time_col, F.max, _last="_change"
    ).select(*key, time_col, *(F.col("_last")[name].alias(name) for name in value_cols))
    return lookup(df, forward_filled, [*key, time_col], "left").select(
        *df.columns, *value_cols
    )
