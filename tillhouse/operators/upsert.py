"""Incremental loading: watermark filters and keyed upserts into partitioned tables.

Key matching is null-safe, and rows are never deleted. Only the partitions that a batch touches
are read and rewritten, so a row's key must determine its partition and cluster columns.
Partitions are replaced atomically, and applying a batch is idempotent.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.operators.latest import latest_per_key
from tillhouse.sources.narrow import pack_columns, unpack_columns
from tillhouse.sources.partitions import in_partitions
from tillhouse.sources.scratch import materialize, tidy_scratch
from tillhouse.sources.tables import Table

# Approximate number of rows that a task can sort without spilling to disk.
ROWS_PER_TASK = 500_000
_SAMPLE_FRACTION = 0.001


class DuplicateKeyError(ValueError):
    """Raised when a batch contains duplicate keys and the caller disallows them."""


@dataclass(frozen=True)
class UpsertStats:
    """Statistics for an upserted batch. ``rows_dropped`` counts rows removed by deduplication."""

    keys: int
    repeated_keys: int
    rows_dropped: int
    partitions: frozenset[Any]

    def counts(self) -> dict[str, Any]:
        """Return the counts that are recorded in the table version's ``notes``."""
        return {
            name: getattr(self, name)
            for name in ("keys", "repeated_keys", "rows_dropped")
        }

    def __str__(self) -> str:
        return (
            f"{self.keys} keys in {len(self.partitions)} partitions; "
            f"{self.repeated_keys} keys were repeated and {self.rows_dropped} rows dropped"
        )


@dataclass(frozen=True)
class _BatchProfile:
    """Batch statistics used to plan an upsert. Only ``rows_of_hottest_key`` is an estimate."""

    partitions: frozenset[Any]
    rows: int
    rows_of_hottest_key: float
    newest: str | None


def high_watermark(rows: DataFrame, column: str) -> DataFrame:
    """Return a single row with the maximum of ``column``, which is null for empty input."""
    return rows.agg(F.max(column).alias(column))


def read_watermark(table: Table, column: str) -> str | None:
    """Return the maximum of ``column`` as a string, or ``None`` if the table is missing or empty.

    Upserts commit the watermark with their data, so the table is scanned only after other kinds
    of write. Any write that can lower the watermark must commit ``watermark=None``.
    """
    if not table.exists():
        return None
    return table.version().notes.get("watermark") or _watermark_text(
        table.read(), column
    )


def after(rows: DataFrame, column: str, watermark: str | None) -> DataFrame:
    """Filter to rows strictly after ``watermark``, if set. The literal enables partition pruning."""
    if watermark is None:
        return rows
    return rows.filter(
        F.col(column) > F.lit(watermark).cast(rows.schema[column].dataType)
    )


def filter_after_watermark(
    rows: DataFrame, target: DataFrame, column: str
) -> DataFrame:
    """Return rows strictly after the target's high watermark, or all rows if the target is empty."""
    return after(rows, column, _watermark_text(target, column))


@tidy_scratch()
def upsert(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    watermark: str | None = None,
    *,
    repeatable: bool = False,
) -> UpsertStats:
    """Upsert ``batch``, keeping the existing or new row with the greatest ``order`` for each key.

    The result is independent of batch boundaries and batch order. The batch's counts are committed
    with the data, along with the maximum of ``watermark``, a date or timestamp column that
    increases with ``order``.

    A ``repeatable`` batch returns the same rows on every read and is merged directly in a single
    shuffle. Any other batch, or one with a hot key, is deduplicated and materialized first.
    """
    profile = _profile_batch(table, batch, key, watermark) if repeatable else None
    if profile and profile.rows_of_hottest_key <= ROWS_PER_TASK:
        partitions, n_rows, batch_watermark, stats = (
            profile.partitions,
            profile.rows,
            profile.newest,
            None,
        )
    else:
        batch, stats, batch_watermark = _deduplicate_batch(
            table, batch, key, order, watermark
        )
        partitions, n_rows = stats.partitions, stats.keys

    rows = batch.withColumn("_in_batch", F.lit(True))
    if table.exists():
        if not partitions:
            return UpsertStats(0, 0, 0, partitions)
        existing = table.read_partitions(partitions)
        rows = existing.withColumn("_in_batch", F.lit(False)).unionByName(rows)
        n_rows += existing.count()
    notes, observation = {}, Observation()
    if watermark:
        watermarks = filter(None, (batch_watermark, read_watermark(table, watermark)))
        notes["watermark"] = max(watermarks, default=None)

    def get_counts() -> dict[str, Any]:
        return stats.counts() if stats else observation.get

    merged = _deduplicate_and_cluster(
        rows, n_rows, _layout_columns(table, key), order, observation
    )
    table.replace_partitions(
        merged, partitions, regroup=False, observed=get_counts, **notes
    )
    return UpsertStats(**get_counts(), partitions=partitions)


@tidy_scratch()
def merge(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *,
    refuse_repeats: bool = False,
) -> tuple[UpsertStats, DataFrame]:
    """Merge ``batch`` into an existing table, updating matched keys and inserting the rest.

    Duplicate keys in the batch resolve to the row with the greatest ``order``, or raise an error
    if ``refuse_repeats`` is set. Returns the batch statistics and the merged table with a
    ``merge_action``: ``inserted``, ``updated``, ``unchanged`` or ``kept`` (not in the batch).
    """
    batch, stats, _ = _deduplicate_batch(table, batch, key, order)
    if refuse_repeats and stats.repeated_keys:
        raise DuplicateKeyError(
            f"{stats.repeated_keys} keys repeat in a batch for {table.name}"
        )

    layout = _layout_columns(table, key)
    values = F.struct(*(name for name in batch.columns if name not in layout))
    existing = table.read_partitions(stats.partitions).select(
        *layout, values.alias("_old")
    )
    incoming = batch.select(*layout, values.alias("_new"))
    action = (
        F.when(F.col("_old").isNull(), "inserted")
        .when(F.col("_new").isNull(), "kept")
        .when(F.col("_old") == F.col("_new"), "unchanged")
        .otherwise("updated")
    )
    merged = (
        existing.unionByName(incoming, allowMissingColumns=True)
        .repartitionByRange(*layout)
        .groupBy(*layout)
        .agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
        .select(
            *layout,
            F.coalesce("_new", "_old").alias("_values"),
            action.alias("merge_action"),
        )
        .select(*layout, "_values.*", "merge_action")
    )
    written = table.replace_partitions(
        merged,
        stats.partitions,
        regroup=False,
        unlisted=["merge_action"],
        **stats.counts(),
    )
    unaffected = table.read().filter(
        ~in_partitions(table.partition_by, stats.partitions)
    )
    return stats, unaffected.withColumn("merge_action", F.lit("kept")).unionByName(
        written
    )


def _watermark_text(rows: DataFrame, column: str) -> str | None:
    return high_watermark(rows, column).select(F.col(column).cast("string")).first()[0]


def _layout_columns(table: Table, key: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([table.partition_by, *table.cluster_by, *key]))


def _profile_batch(
    table: Table, batch: DataFrame, key: Sequence[str], watermark: str | None
) -> _BatchProfile:
    sampled_key = F.when(F.rand(seed=0) < _SAMPLE_FRACTION, F.xxhash64(*key)).alias(
        "_key"
    )
    watermark_expr = (
        F.col(watermark) if watermark else F.lit(None).cast("date")
    ).alias("_mark")
    partition_rows, n_rows, max_sampled_rows, batch_watermark = (
        batch.select(table.partition_by, sampled_key, watermark_expr)
        .groupBy(table.partition_by, "_key")
        .agg(F.count("*").alias("_rows"), F.max("_mark").alias("_mark"))
        .agg(
            F.collect_set(F.struct(table.partition_by)),
            F.sum("_rows"),
            F.max(F.when(F.col("_key").isNotNull(), F.col("_rows"))),
            F.max("_mark").cast("string"),
        )
        .first()
    )
    partitions = frozenset(value for (value,) in partition_rows)
    return _BatchProfile(
        partitions,
        n_rows or 0,
        (max_sampled_rows or 0) / _SAMPLE_FRACTION,
        batch_watermark,
    )


def _deduplicate_and_cluster(
    rows: DataFrame,
    n_rows: int,
    layout: Sequence[str],
    order: Sequence[str],
    observation: Observation,
) -> DataFrame:
    """Deduplicate and cluster rows in one shuffle, observing statistics for ``_in_batch`` keys."""
    schema = rows.drop("_in_batch").schema
    n_tasks = n_rows // ROWS_PER_TASK + 1
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartition_args = [n_tasks, *layout] if n_tasks > shuffle_partitions else layout
    shuffled = pack_columns(rows, layout).repartitionByRange(*repartition_args)
    # Keep the layout columns packed until the end to avoid a second shuffle and sort.
    shuffled = unpack_columns(
        shuffled, (field for field in schema if field.name not in layout)
    )
    latest = latest_per_key(shuffled, layout, order, _rows=F.count_if("_in_batch"))
    merged = latest.observe(
        observation, *_upsert_stats_aggregates()
    ).sortWithinPartitions(*layout)
    return unpack_columns(merged.drop("_rows", "_in_batch"), schema)


def _upsert_stats_aggregates() -> list[Column]:
    """Return the :class:`UpsertStats` count aggregates, given each key's batch count in ``_rows``."""
    n_rows = F.col("_rows")
    return [
        F.count_if(n_rows > 0).alias("keys"),
        F.count_if(n_rows > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(n_rows > 1, n_rows - 1)), F.lit(0)).alias(
            "rows_dropped"
        ),
    ]


def _deduplicate_batch(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    watermark: str | None = None,
) -> tuple[DataFrame, UpsertStats, str | None]:
    """Return the deduplicated batch, its statistics and its high watermark from a single pass."""
    observation = Observation()
    deduplicated = latest_per_key(batch, key, order, _rows=F.count("*")).observe(
        observation,
        *_upsert_stats_aggregates(),
        F.collect_set(F.struct(table.partition_by)).alias("partitions"),
        F.max(watermark or F.lit(None)).cast("string").alias("newest"),
    )
    batch = materialize(deduplicated.drop("_rows"), "batch")
    *counts, partition_rows, batch_watermark = observation.get.values()
    return (
        batch,
        UpsertStats(*counts, frozenset(value for (value,) in partition_rows)),
        batch_watermark,
    )
