"""SCD Type 2 histories: one row per version, valid over ``[valid_from, valid_to)``.

A version whose ``valid_to`` is null is open. All key and value comparisons are null-safe.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.running import running_aggregate
from tillhouse.sources.scratch import materialize


def apply_snapshots(
    history: DataFrame | None,
    snapshots: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    first_at: datetime,
    *,
    close_missing: bool = True,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Apply any number of full snapshots, all newer than ``history``, in a single pass.

    Each row of ``snapshots`` has ``snapshot_at`` and ``next_snapshot_at``, which is null in the
    last snapshot. ``first_at`` is the time of the first snapshot. Duplicate keys within a snapshot
    resolve to the row with the greatest values.

    A version closes at the first snapshot where its ``tracked_cols`` change or, with
    ``close_missing``, its key is absent. A snapshot key left without an open version gets a new
    one. ``carried`` columns come from a version's first snapshot; changes to them don't close it.
    """
    # Structs make comparisons null-safe while keeping the joins plain equi-joins.
    struct_cols = {"_key": F.struct(*key), "_values": F.struct(*tracked_cols)}
    intervals = _find_unchanged_intervals(
        snapshots.withColumns(struct_cols), close_missing, carried
    )
    if history is None:
        return _to_scd_versions(intervals, key, carried)

    # A key's leading interval is the one contiguous with the existing history.
    is_leading = (
        F.col("_from") == timestamp_literal(first_at)
        if close_missing
        else F.col("_run") == 1
    )
    intervals = materialize(intervals.withColumn("_leads", is_leading), "runs")
    leading = (
        intervals.filter("_leads")
        .withColumnRenamed("_values", "_listed")
        .drop(*carried)
    )
    open_versions = history.filter(F.col("valid_to").isNull()).withColumns(struct_cols)

    valid_to = F.when(F.col("_values") == F.col("_listed"), F.col("_to")).otherwise(
        timestamp_literal(first_at) if close_missing else F.col("_from")
    )
    updated = lookup(open_versions, leading, ["_key"], "left").withColumn(
        "valid_to", valid_to
    )
    current_values = open_versions.select(
        *struct_cols, F.lit(True).alias("_leads")
    ).distinct()
    new_intervals = intervals.join(current_values, current_values.columns, "left_anti")
    return (
        history.filter(F.col("valid_to").isNotNull())
        .unionByName(updated.select(*history.columns))
        .unionByName(_to_scd_versions(new_intervals, key, carried))
    )


def versions_from_observations(
    observations: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Collapse each key's consecutive observations with equal ``tracked_cols`` into one version.

    Expects one row per key and ``time_col``, so the number of observation times bounds each window.
    """
    window = Window.partitionBy(*key).orderBy(time_col)
    values = F.struct(*tracked_cols)
    return (
        observations.withColumn("_same", values.eqNullSafe(F.lag(values).over(window)))
        .filter(~F.col("_same"))
        .select(
            *key,
            *tracked_cols,
            F.col(time_col).alias("valid_from"),
            F.lead(time_col).over(window).alias("valid_to"),
        )
    )


def build_change_timeline(
    history: DataFrame, key: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Flatten a history whose versions may overlap into a timeline of changes per key.

    Returns one row per key and ``changed_at`` (the start or end of a version), with the
    ``valid_from`` and ``tracked_cols`` of the version in effect from then on, or nulls in a gap.
    Overlaps resolve to the version with the latest start, then the greatest values.

    Each key's change times are numbered, which turns every version into an integer range. To avoid
    joining every time to every version, each range is covered with aligned power-of-two blocks,
    and each time is joined only to the O(log n) blocks that contain it.
    """
    versions = (
        history.filter(
            F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
        )
        .groupBy(F.struct(*key).alias("_key"), "valid_from", "valid_to")
        .agg(F.max(F.struct("valid_from", *tracked_cols)).alias("_version"))
    )
    endpoints = F.explode(F.array("valid_from", "valid_to"))
    boundaries = versions.withColumns({"changed_at": endpoints, "_one": F.lit(1)})
    boundaries = materialize(
        running_aggregate(boundaries, ["_key"], "changed_at", F.sum, _number="_one"),
        "edges",
    )

    first_block = F.expr("shiftright(_first - 1, _level) + 1")
    last_block = F.expr("shiftright(_end, _level) - 1")
    blocks = (
        boundaries.groupBy("_key", "_version", "valid_to")
        .agg(F.min("_number").alias("_first"), F.max("_number").alias("_end"))
        .withColumn(
            "_level", F.explode(F.expr("sequence(0, int(log2(_end - _first + 0.5)))"))
        )
        .filter(first_block <= last_block)
        .withColumn(
            "_block", F.explode(F.array_distinct(F.array(first_block, last_block)))
        )
        .groupBy("_key", "_level", "_block")
        .agg(F.max("_version").alias("_version"))
    )
    return (
        boundaries.filter(F.col("changed_at").isNotNull())
        .select("_key", "changed_at", "_number")
        .distinct()
        .withColumn(
            "_level", F.explode(F.expr("sequence(0, int(log2(_number + 0.5)))"))
        )
        .withColumn("_block", F.expr("shiftright(_number, _level)"))
        .join(blocks, ["_key", "_level", "_block"], "left")
        .groupBy("_key", "changed_at")
        .agg(F.max("_version").alias("_version"))
        .select("_key.*", "changed_at", "_version.*")
    )


def _find_unchanged_intervals(
    snapshots: DataFrame, close_missing: bool, carried: Sequence[str]
) -> DataFrame:
    """Return the intervals ``[_from, _to)`` in which a key appears with unchanged values.

    Deduplicates first, so each key's window holds at most one row per snapshot.
    """
    snapshot_at = F.col("snapshot_at")
    next_snapshot_at = F.col("next_snapshot_at")
    values = F.col("_values")
    records = snapshots.select("_key", snapshot_at, next_snapshot_at, values, *carried)
    records = latest_per_key(records, ["_key", "snapshot_at"], ["_values"])
    initial_values = (F.min_by(name, snapshot_at).alias(name) for name in carried)
    window = Window.partitionBy("_key").orderBy(snapshot_at)
    is_continuation = (F.lag("_to").over(window) == snapshot_at) & (
        F.lag(values).over(window) == values
    )
    return (
        records.withColumn(
            "_to",
            next_snapshot_at if close_missing else F.lead(snapshot_at).over(window),
        )
        .withColumn("_starts", ~is_continuation.eqNullSafe(True))
        .withColumn("_run", F.count_if("_starts").over(window))
        .groupBy("_key", "_run", values)
        .agg(
            F.min(snapshot_at).alias("_from"),
            F.max_by("_to", snapshot_at).alias("_to"),
            *initial_values,
        )
    )


def _to_scd_versions(
    intervals: DataFrame, key: Sequence[str], carried: Sequence[str]
) -> DataFrame:
    """Convert intervals to SCD versions, deriving ``scd_id`` from only the key and start time."""
    id_parts = (*(F.col("_key")[name] for name in key), F.col("_from"))
    return intervals.select(
        "_key.*",
        "_values.*",
        *carried,
        F.md5(F.to_json(F.array(*(part.cast("string") for part in id_parts)))).alias(
            "scd_id"
        ),
        F.col("_from").alias("updated_at"),
        F.col("_from").alias("valid_from"),
        F.col("_to").alias("valid_to"),
    )
