"""Partition discovery, partition filters and repartitioning for writes."""

from collections.abc import Collection, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizing import fills_the_cluster
from tillhouse.sources.files import Files
from tillhouse.sources.narrow import pack_columns, unpack_columns

_MIN_ROWS_PER_FILE = 100_000
# By default a Spark scan task reads at most this many files, and thus this many table partitions.
_MAX_OPEN_FILES = 32


def get_partition_values(rows: DataFrame, column: str) -> set[Any]:
    """Return the distinct values of a partition column, such as days, months or buckets."""
    return {value for (value,) in rows.select(column).distinct().collect()}


def in_partitions(column: str, values: Collection[Any]) -> Column:
    """Return a null-safe filter for the given partitions. ``None`` selects the null partition."""
    partition_column = F.col(column)
    in_values = partition_column.isin([value for value in values if value is not None])
    return (
        partition_column.isNull() | in_values
        if None in values
        else partition_column.isNotNull() & in_values
    )


def parse_partition_day(value: str) -> date | None:
    """Parse a partition value as a date, returning ``None`` for the null partition."""
    return date.fromisoformat(value) if value[:1].isdigit() else None


def list_partition_folders(files: Files, directory: str) -> dict[str, str]:
    """Map each partition value in ``directory`` to its ``column=value`` subdirectory name."""
    return {
        name.partition("=")[2]: name
        for name in files.names_in(directory)
        if "=" in name
    }


def can_write_without_shuffle(rows: DataFrame, partition_by: str) -> bool:
    """Return whether ``rows`` can be written in parallel as is, without creating many small files.

    Only the partition column is scanned.
    """
    file_counts_df = rows.groupBy(
        F.spark_partition_id().alias("_task"), partition_by
    ).count()
    num_files, num_rows, num_tasks, num_partitions = file_counts_df.agg(
        F.count("*"),
        F.sum("count"),
        F.count_distinct("_task"),
        F.count_distinct(partition_by),
    ).first()
    return num_tasks > 1 and num_files <= max(
        2 * (num_tasks + num_partitions), num_rows / _MIN_ROWS_PER_FILE
    )


def with_concurrent_writers(rows: DataFrame) -> DataFrame:
    """Enable concurrent output writers for ``rows``, so a partitioned write can skip sorting.

    By default Spark sorts each task's rows by partition, even if there is only one. Use this for
    already clustered data; a task that hits the open-file limit still sorts its remaining rows.
    """
    spark = rows.sparkSession
    # Clone the session: Spark has no per-write option for this, and other threads may be using it.
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(
        "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
    )
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(cloned_session, rows._jdf.queryExecution().analyzed()),
        spark,
    )


def repartition_for_write(
    rows: DataFrame, partition_by: str, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition by the partition column, splitting large partitions across several tasks.

    Range partitioning needs a sampling pass; large writes avoid it by letting AQE handle skew.
    """
    aqe_enabled = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    if not cluster_by and aqe_enabled and fills_the_cluster(rows):
        return rows.hint("rebalance", partition_by)
    # Add a salt so that a hot key can't overload one writer. Range boundaries can then split rows
    # with equal cluster keys, and even exact duplicates that come from different tasks.
    sort_columns = [partition_by, *cluster_by]
    salted_df = pack_columns(rows, sort_columns).withColumn(
        "_spread", F.hash(F.spark_partition_id(), "*")
    )
    repartitioned_df = salted_df.repartitionByRange(*sort_columns, "_spread").drop(
        "_spread"
    )
    return unpack_columns(
        repartitioned_df.sortWithinPartitions(*sort_columns), rows.schema
    )
