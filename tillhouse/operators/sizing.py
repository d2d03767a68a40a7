"""Broadcast and partitioning heuristics based on optimizer size estimates. None affects results."""

from pyspark.sql import DataFrame

# Smallest file split size that Spark uses for a scan task.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10
_SMALL_SCAN_SPLITS = 4
_TEXT_BYTES_PER_TASK = 16 * 2**20
# Approximate size below which adaptive execution doesn't split a partition.
_MIN_SKEWED_BYTES = 64 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def fills_the_cluster(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough to keep every core busy at the usual task size."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return _estimate_size_bytes(df) > n_cores * _MIN_SKEWED_BYTES


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few megabytes to parallelize expensive per-row work.

    Parquet can pack a few hundred thousand rows into one split. Larger scans are left unchanged.
    """
    size_bytes = _estimate_size_bytes(df)
    n_tasks = min(
        size_bytes // _MIN_BYTES_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    if n_tasks < 2 or size_bytes > _SMALL_SCAN_SPLITS * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(n_tasks)


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan by its size in bytes. Spark otherwise runs a task per few dozen small files."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        max(4 * n_cores, _estimate_size_bytes(df) // _TEXT_BYTES_PER_TASK)
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
