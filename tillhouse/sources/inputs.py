"""Readers for input tables stored as ``NAME.parquet`` (file or directory) in a data directory."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import with_utc_timestamps
from tillhouse.sources.files import Files

SOURCE_TABLE = "grocery_transactions"
RAW_LOG = "raw_grocery_transactions"

# Reads a full table by name, for example ``Database.extract`` or a ``folder_source``.
Source = Callable[[str], DataFrame]


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a batch DataFrame with UTC timestamps."""
    return with_utc_timestamps(spark.read.parquet(f"{data_dir}/{table_name}.parquet"))


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files.

    A large backlog is split into micro-batches, so an interruption doesn't lose all progress.
    """
    path = f"{data_dir}/{table_name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not Files(spark).is_folder(path):
        # The file source only accepts a single file as a glob pattern, hence the braces.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    return with_utc_timestamps(reader.parquet(path))


def folder_source(
    spark: SparkSession, data_dir: str, table_names: Collection[str]
) -> Source:
    """Return a source that exposes only the given tables from ``data_dir``."""

    def extract(table_name: str) -> DataFrame:
        if table_name not in table_names:
            raise LookupError(f"the source has no table {table_name!r}")
        return read_input(spark, data_dir, table_name)

    return extract
