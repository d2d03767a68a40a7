"""Versioned Parquet tables, updated by writing a new directory and repointing the catalog.

Overwriting Parquet in place loses data if the job fails midway, so files are never overwritten. A
small version file lists the current directories, which makes multi-partition commits atomic and
lets a session register a table missing from its catalog. Each table supports one writer at a time.
"""

import time
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.catalog import NULL_PARTITION, CatalogEntry, fingerprint
from tillhouse.sources.files import COMPRESSION, Files
from tillhouse.sources.partitions import (
    in_partitions,
    list_partition_folders,
    repartition_for_write,
)
from tillhouse.sources.schemas import column_signatures, require_same_columns

_WRITE_PREFIX = "write-"

# Write-audit-publish hook: validates staged data and raises an exception to abort the commit.
Audit = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Version:
    """A snapshot of a :class:`Table`'s schema and data locations after a write."""

    number: int = 0
    schema: dict[str, Any] | None = None
    # Maps each partition value to its subdirectory. Unpartitioned tables use the single key "".
    subfolders: dict[str, str] = field(default_factory=dict)
    # Writer-defined metadata committed with the data, such as the last processed batch.
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def mark(self) -> str:
        return f"{self.number}-{fingerprint(asdict(self))}"


class Table:
    """A versioned table that supports full and partition-level replacement.

    ``partition_by`` names a date or integer column. With ``cluster_by``, the files of a partition
    hold disjoint, sorted ranges of those columns, which enables data skipping for filters on them.

    Replaced files are retained for in-flight readers. With ``expire_after``, each commit deletes
    files that were written by this instance and replaced at least that long ago.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        table_path: str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
        expire_after: timedelta | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.folder = table_path
        self.partition_by = partition_by
        self.cluster_by = tuple(cluster_by)
        self._files = Files(spark)
        self._entry = CatalogEntry(spark, name, table_path)
        self._newest = Version()
        self._registered_number = 0
        self._expire_after = expire_after
        # Maps each (subdirectory, partition value) written by this instance to its replacement time.
        self._own_writes: dict[tuple[str, str], float | None] = {}

    def exists(self) -> bool:
        return self.version().number > 0

    def version(self) -> Version:
        """Return the latest version, or version 0 if the table has never been written."""
        if not self._newest.number:
            names = self._files.names_in(f"{self.folder}/_versions")
            version_numbers = (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            )
            self._newest = self._load(max(version_numbers, default=0))
        # Probe for newer versions: streams commit one per batch, too many to list on every read.
        while self._files.exists(self._version_path(self._newest.number + 1)):
            self._newest = self._load(self._newest.number + 1)
        return self._newest

    def read(self) -> DataFrame:
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"{self.name} has not been written yet")
        self._register(version)
        return self.spark.table(self.name).select(
            *StructType.fromJson(version.schema).names
        )

    def registered_name(self) -> str:
        """Sync the catalog to the latest version and return the table name for use in SQL."""
        self.read()
        return self.name

    def read_partitions(self, values: Collection[Any]) -> DataFrame:
        """Read only the given partitions."""
        return self.read().filter(in_partitions(self.partition_by, values))

    def replace(
        self,
        rows: DataFrame,
        *,
        regroup: bool = True,
        audit: Audit | None = None,
        **metadata: Any,
    ) -> DataFrame:
        """Replace all data with ``rows``, which may be read from this table, and return the result.

        Pass ``regroup=False`` to skip the shuffle if the data is already clustered by partition.
        """
        version_number = self.version().number + 1
        new_subdirs = self._write(rows, regroup, audit)
        self.publish(
            Version(version_number, rows.schema.jsonValue(), new_subdirs, metadata)
        )
        return self.read()

    def replace_partitions(
        self,
        rows: DataFrame,
        values: Collection[Any],
        *,
        regroup: bool = True,
        audit: Audit | None = None,
        unlisted: Sequence[str] = (),
        observed: Callable[[], dict[str, Any]] = dict,
        **metadata: Any,
    ) -> DataFrame | None:
        """Atomically replace the given partitions with ``rows``, leaving the others unchanged.

        Partitions in ``values`` with no matching rows are emptied. ``unlisted`` columns are written
        but excluded from the table schema; if there are any, the written rows are returned with them.
        ``observed`` returns additional commit metadata that is only available after the write.
        """
        previous = self.version()
        table_schema = rows.drop(*unlisted).schema
        if previous.schema:
            require_same_columns(
                self.name, StructType.fromJson(previous.schema), table_schema
            )
        target_values = {
            NULL_PARTITION if value is None else str(value) for value in values
        }
        new_subdirs = self._write(rows, regroup, audit)
        if unexpected_values := new_subdirs.keys() - target_values:
            raise ValueError(
                f"rows lie outside the partitions to replace: {sorted(unexpected_values)}"
            )
        retained_subdirs = {
            value: subdir
            for value, subdir in previous.subfolders.items()
            if value not in target_values
        }
        schema = previous.schema or table_schema.jsonValue()
        metadata |= observed()
        self.publish(
            Version(
                previous.number + 1,
                schema,
                retained_subdirs | new_subdirs,
                previous.notes | metadata,
            )
        )
        if not unlisted:
            return None
        paths = {f"{self.folder}/{subdir}" for subdir in new_subdirs.values()}
        return self.spark.read.schema(rows.schema).parquet(*paths)

    def publish(self, version: Version) -> None:
        """Publish already written data files. Creating the version file is the commit point."""
        self._files.create_json(self._version_path(version.number), asdict(version))
        self._register(version)
        if self._expire_after is not None:
            self._expire_own_writes(version)

    def retired_folders(self) -> list[str]:
        """Return directories unreferenced by the latest version: replaced data and aborted writes.

        A retention job can delete them when no write is running and old readers have finished.
        """
        active_subdirs = self.version().subfolders
        unreferenced_subdirs = []
        for subdir in self._files.names_in(self.folder):
            if not subdir.startswith(_WRITE_PREFIX):
                continue
            if subdir not in active_subdirs.values():
                unreferenced_subdirs.append(subdir)
                continue
            for value, name in list_partition_folders(
                self._files, f"{self.folder}/{subdir}"
            ).items():
                if active_subdirs.get(value) != subdir:
                    unreferenced_subdirs.append(f"{subdir}/{name}")
        return [f"{self.folder}/{subdir}" for subdir in unreferenced_subdirs]

    def _write(
        self, rows: DataFrame, regroup: bool, audit: Audit | None
    ) -> dict[str, str]:
        subdir = _WRITE_PREFIX + uuid.uuid4().hex
        output_path = f"{self.folder}/{subdir}"
        if self.partition_by and regroup:
            rows = repartition_for_write(rows, self.partition_by, self.cluster_by)
        rows.write.parquet(
            output_path, partitionBy=self.partition_by, compression=COMPRESSION
        )
        if audit:
            audit(self.spark.read.schema(rows.schema).parquet(output_path))
        values = (
            list_partition_folders(self._files, output_path)
            if self.partition_by
            else [""]
        )
        if self._expire_after is not None:
            self._own_writes.update({(subdir, value): None for value in values})
        return dict.fromkeys(values, subdir)

    def _expire_own_writes(self, version: Version) -> None:
        now = time.monotonic()
        for (subdir, value), replaced_at in list(self._own_writes.items()):
            if version.subfolders.get(value) == subdir:
                continue
            self._own_writes[subdir, value] = replaced_at = replaced_at or now
            if now - replaced_at >= self._expire_after.total_seconds():
                del self._own_writes[subdir, value]
                is_last_partition = all(
                    other_subdir != subdir for other_subdir, _ in self._own_writes
                )
                partition_suffix = (
                    "" if is_last_partition else f"/{self.partition_by}={value}"
                )
                fs, expired_path = self._files.locate(
                    f"{self.folder}/{subdir}{partition_suffix}"
                )
                fs.delete(expired_path, True)

    def _register(self, version: Version) -> None:
        """Sync the catalog to ``version``. If interrupted, the next read completes the sync."""
        catalog_version = self._version_in_catalog()
        if catalog_version.number < version.number:
            self._repoint(catalog_version, version)
        elif self._registered_number != version.number:
            # Another session updated the catalog, so this session's file listing may be stale.
            self.spark.catalog.refreshTable(self.name)
        self._registered_number = version.number

    def _version_in_catalog(self) -> Version:
        """Return the registered version, or version 0 if missing or left over from deleted data."""
        marker = self._entry.last_mark()
        version_number = int(marker.partition("-")[0]) if "-" in marker else 0
        catalog_version = self._load(
            version_number
            if self._files.exists(self._version_path(version_number))
            else 0
        )
        return catalog_version if catalog_version.mark == marker else Version()

    def _repoint(self, current: Version, target: Version) -> None:
        schema = StructType.fromJson(target.schema)
        if not current.schema or column_signatures(
            StructType.fromJson(current.schema)
        ) != column_signatures(schema):
            self._entry.create(schema, self.partition_by)
            current = Version()
        if self.partition_by:
            self._entry.point_partitions_at(
                self.partition_by, target.subfolders, current.subfolders
            )
        else:
            self._entry.point_at(target.subfolders[""])
        self._entry.mark(target.mark)

    def _load(self, version_number: int) -> Version:
        return (
            Version(**self._files.read_json(self._version_path(version_number)))
            if version_number
            else Version()
        )

    def _version_path(self, version_number: int) -> str:
        return f"{self.folder}/_versions/{version_number:010d}.json"
