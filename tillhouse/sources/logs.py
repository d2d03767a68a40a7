"""Append-only Parquet tables, such as the raw log.

A small metadata file stored with the data lets a session register the table if it is missing from
its catalog. Each table supports only one writer at a time.
"""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.times import to_utc_date, utc_now
from tillhouse.sources.catalog import CatalogEntry, fingerprint
from tillhouse.sources.files import COMPRESSION, Files
from tillhouse.sources.partitions import (
    in_partitions,
    parse_partition_day,
    list_partition_folders,
    repartition_for_write,
    with_concurrent_writers,
)
from tillhouse.sources.schemas import SchemaMismatchError, require_same_columns

log = logging.getLogger(__name__)


class LogTable:
    """An append-only table, optionally partitioned by the date of the ``day_of`` column.

    The first append permanently sets the schema and partitioning.
    """

    _DERIVED_DAY = "_day"

    def __init__(
        self, spark: SparkSession, name: str, table_path: str, day_of: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        self.folder = table_path
        self._day_of = day_of
        self._files = Files(spark)
        self._entry = CatalogEntry(spark, name, table_path)
        self._description_path = f"{table_path}/_table.json"

    def exists(self) -> bool:
        return self._files.exists(self._description_path)

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"{self.name} has not been written yet")
        self._register()
        return self.spark.table(self.name).drop(self._DERIVED_DAY)

    def append(self, df: DataFrame, *, regroup: bool = True) -> int:
        """Append ``df`` and return the number of rows written. Fails on a schema mismatch.

        Rows are repartitioned by day to avoid one file per task in each partition. Pass
        ``regroup=False`` to skip the shuffle and sort for a single day or data clustered by day.
        """
        if not self.exists():
            self._describe(df)
        require_same_columns(self.name, self.read().schema, df.schema)
        day_of = self._files.read_json(self._description_path)["day_of"]
        if self._day_of not in (None, day_of):
            log.warning(
                "%s stays divided by %s, not by %s", self.name, day_of, self._day_of
            )
        df, partition_by = self._with_day(df, day_of)
        if withdrawn_days := self._withdrawn_days():
            error_expr = F.raise_error(
                F.lit(f"{self.name} takes no rows for a withdrawn day")
            )
            day = F.col(partition_by).cast("string")
            df = df.filter(F.when(day.isin(withdrawn_days), error_expr).otherwise(True))
        if partition_by:
            df = (
                repartition_for_write(df, partition_by)
                if regroup
                else with_concurrent_writers(df)
            )
        observation = Observation()
        writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write
        # A job commit publishes all task output under its attempt ID. A unique ID prevents it
        # from committing orphaned files left by an earlier append that was killed.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
        )
        try:
            writer.parquet(
                self.folder, "append", partitionBy=partition_by, compression=COMPRESSION
            )
        finally:
            self.spark.catalog.refreshTable(self.name)
        self._register()
        return observation.get["rows"]

    def withdraw(self, day: date) -> None:
        """Permanently exclude a day's partition with a tombstone. Its files are not deleted."""
        if not self._partition_by():
            raise ValueError(f"{self.name} is not divided by day")
        if str(day) not in self._withdrawn_days():
            self._files.create_json(
                f"{self.folder}/_withdrawn/{day}.json", {"at": utc_now()}
            )
        self._register()

    def day_marks(self) -> dict[str, str]:
        """Return a fingerprint of each day's files for change detection, without opening them.

        The key "" covers the null partition, or the entire table if it is unpartitioned.
        """
        self.spark.catalog.refreshTable(self.name)
        files_df = self.spark.read.format("binaryFile").load(
            self.folder, recursiveFileLookup=True
        )
        day = F.regexp_extract("path", r"=([0-9-]+)/[^/]+$", 1)
        file_hash = F.xxhash64(day, "_metadata.file_name", "length", "modificationTime")
        day_hash = F.hex(F.bit_xor(file_hash))
        return dict(
            files_df.filter(~day.isin(self._withdrawn_days()))
            .groupBy(day)
            .agg(day_hash)
            .collect()
        )

    def count(self) -> int:
        """Return the row count. Counts are cached per day, so only changed days are scanned."""
        if not (partition_by := self._partition_by()):
            return self.read().count()
        cache_dir = f"{self.folder}/_counts"
        day_hashes = self.day_marks()
        cache_files = [
            name for name in self._files.names_in(cache_dir) if name.endswith(".json")
        ]
        counts_by_hash = (
            self._files.read_json(f"{cache_dir}/{cache_files[-1]}")
            if cache_files
            else {}
        )
        hashes_by_date = {
            parse_partition_day(day): day_hash for day, day_hash in day_hashes.items()
        }
        if uncached := {
            day: day_hash
            for day, day_hash in hashes_by_date.items()
            if day_hash not in counts_by_hash
        }:
            self._register()
            df = self.spark.table(self.name).filter(
                in_partitions(partition_by, uncached)
            )
            counts_by_date = dict(df.groupBy(partition_by).count().collect())
            counts_by_hash |= {
                day_hash: counts_by_date.get(day, 0)
                for day, day_hash in uncached.items()
            }
            self._files.create_json(
                f"{cache_dir}/{len(cache_files):010d}.json", counts_by_hash
            )
        return sum(counts_by_hash[day_hash] for day_hash in day_hashes.values())

    def _partition_by(self) -> str | None:
        return self._files.read_json(self._description_path)["partition_by"]

    def _withdrawn_days(self) -> list[str]:
        names = self._files.names_in(f"{self.folder}/_withdrawn")
        return [name.removesuffix(".json") for name in names if name.endswith(".json")]

    def _with_day(
        self, df: DataFrame, day_of: str | None
    ) -> tuple[DataFrame, str | None]:
        dtype = dict(df.dtypes).get(day_of)
        if day_of is None or dtype == "date":
            return df, day_of
        if dtype != "timestamp_ntz":
            raise SchemaMismatchError(f"{day_of!r} is no date or timestamp column")
        return df.withColumn(self._DERIVED_DAY, to_utc_date(day_of)), self._DERIVED_DAY

    def _describe(self, df: DataFrame) -> None:
        output_df, partition_by = self._with_day(df, self._day_of)
        metadata = {
            "schema": output_df.schema.jsonValue(),
            "day_of": self._day_of,
            "partition_by": partition_by,
        }
        self._files.create_json(self._description_path, metadata)

    def _register(self) -> None:
        """Sync the catalog with storage, including partitions left by an interrupted append."""
        metadata = self._files.read_json(self._description_path)
        partition_by = metadata["partition_by"]
        if self._entry.last_mark() != fingerprint(metadata):
            self._entry.create(StructType.fromJson(metadata["schema"]), partition_by)
            self._entry.mark(fingerprint(metadata))
        if partition_by:
            active_days = (
                list_partition_folders(self._files, self.folder).keys()
                - self._withdrawn_days()
            )
            self._entry.set_partitions(partition_by, active_days)
