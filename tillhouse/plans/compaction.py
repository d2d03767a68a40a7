"""Table maintenance: small-file compaction and raw log deduplication."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.columns import SOURCE_COLUMNS
from tillhouse.jobs import job
from tillhouse.sources.inputs import RAW_LOG, read_input
from tillhouse.sources.partitions import get_partition_values
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

SMALL_FILE_BYTES = 16 * 2**20


class CompactionError(RuntimeError):
    """Raised when a compacted table's row count doesn't reconcile with its input."""


def profile_file_layout(
    table: Table, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Count rows, files, small files and overlapping files per partition of a clustered table.

    A file counts as overlapping if its cluster key range overlaps the previous file's in key order.
    """
    partition_col = table.partition_by
    cluster_key = F.struct(*table.cluster_by)
    file_stats = (
        table.read()
        .groupBy(partition_col, "_metadata.file_path", "_metadata.file_size")
        .agg(
            F.count("*").alias("rows"),
            F.min(cluster_key).alias("low"),
            F.max(cluster_key).alias("high"),
        )
    )
    key_range_window = Window.partitionBy(partition_col).orderBy("low", "high")
    return (
        file_stats.withColumn(
            "overlaps", F.col("low") < F.lag("high").over(key_range_window)
        )
        .groupBy(partition_col)
        .agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("files"),
            F.count_if(F.col("file_size") < small_file_bytes).alias("small_files"),
            F.count_if("overlaps").alias("overlapping_files"),
        )
    )


def compact_files(table: Table, small_file_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Rewrite only the partitions with too many small files or overlapping cluster key ranges.

    A clustered write may leave a small file at each end of a partition, so two are tolerated.
    Returns row and file counts per partition, before and after.
    """
    partition_col = table.partition_by
    needs_compaction = (F.col("small_files") > 2) | (F.col("overlapping_files") > 0)
    before = profile_file_layout(table, small_file_bytes).withColumn(
        "compacted", needs_compaction
    )
    before = materialize(before, "layout")
    if partition_values := get_partition_values(
        before.filter("compacted"), partition_col
    ):
        df = table.read_partitions(partition_values)
        table.replace_partitions(
            df, partition_values, audit=partial(_validate_row_count, df, F.count("*"))
        )

    after = (
        table.read()
        .groupBy(F.col(partition_col).alias("value"))
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("_metadata.file_path").alias("files_after"),
        )
    )
    return before.join(
        after, F.col(partition_col).eqNullSafe(F.col("value")), "left"
    ).select(
        partition_col,
        "compacted",
        F.col("rows").alias("rows_before"),
        "rows_after",
        F.col("files").alias("files_before"),
        "files_after",
    )


def deduplicate_raw_log(raw: DataFrame) -> DataFrame:
    """Return distinct source rows with their first and last ingestion times, load count and row count."""
    return (
        raw.groupBy(*SOURCE_COLUMNS, "_ingested_at")
        .count()
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
            F.count("*").alias("load_count"),
            F.sum("count").alias("row_count"),
        )
    )


@job
def raw_log_compaction(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a deduplicated copy of the raw log and publish it if the row counts reconcile."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw = read_input(spark, data_dir, RAW_LOG)
    table = warehouse.table("bronze", f"{RAW_LOG}_compacted")
    row_count_audit = partial(_validate_row_count, raw, F.sum("row_count"))
    return table.replace(deduplicate_raw_log(raw), audit=row_count_audit)


def _validate_row_count(
    original: DataFrame, tally: Column, compacted: DataFrame
) -> None:
    actual = compacted.agg(tally).first()[0] or 0
    expected = original.count()
    if actual != expected:
        raise CompactionError(f"the compacted rows stand for {actual} of {expected}")
