"""Catalog management for external Parquet tables. Catalog changes never modify data files."""

import hashlib
import json
from collections.abc import Collection, Mapping
from functools import partial
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.columns import COLUMN_DESCRIPTIONS
from tillhouse.concurrently import run_concurrently

# Spark's placeholder for a null partition value in a directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_FOLDER_PROPERTY = "tillhouse.folder"
_VERSION_PROPERTY = "tillhouse.version"


class CatalogEntry:
    """A catalog entry that registers the files under ``table_path`` as ``schema.table``."""

    def __init__(self, spark: SparkSession, name: str, table_path: str) -> None:
        self._spark = spark
        self._name = name
        self._folder = table_path

    def last_mark(self) -> str:
        """Return the version marker, or an empty string if the entry is missing or incomplete."""
        if not self._spark.catalog.tableExists(self._name):
            return ""
        properties = dict(self._spark.sql(f"SHOW TBLPROPERTIES {self._name}").collect())
        if properties.get(_FOLDER_PROPERTY) != self._folder:
            raise ValueError(
                f"{self._name} is taken by a table that is not in {self._folder}"
            )
        return properties.get(_VERSION_PROPERTY, "")

    def mark(self, version: str) -> None:
        """Record that the entry is fully synced to the given version."""
        self._alter(f"SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version}')")

    def create(self, schema: StructType, partition_by: str | None) -> None:
        """Create or recreate the entry with no partitions registered."""
        partition_clause = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        table_schema = StructType()
        for column in schema.toNullable():
            metadata = (
                {"comment": COLUMN_DESCRIPTIONS[column.name]}
                if column.name in COLUMN_DESCRIPTIONS
                else {}
            )
            table_schema.add(column.name, column.dataType, metadata=metadata)
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
        self._spark.sql(
            f"CREATE TABLE {self._name} ({table_schema.toDDL()}) USING parquet "
            f"{partition_clause} LOCATION {sql_string_literal(self._folder)} "
            f"TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {sql_string_literal(self._folder)})"
        )

    def point_at(self, subdir: str) -> None:
        self._alter(f"SET LOCATION {sql_string_literal(f'{self._folder}/{subdir}')}")

    def set_partitions(self, column: str, values: Collection[str]) -> None:
        """Register exactly the given partitions, which are stored directly under the table path."""
        existing_values = self._partition_values()
        if clauses := [
            _partition_spec(column, value) for value in set(values) - existing_values
        ]:
            self._alter("ADD IF NOT EXISTS " + " ".join(clauses))
        self._drop_partitions(column, existing_values.difference(values))

    def point_partitions_at(
        self,
        column: str,
        subdirs: Mapping[str, str],
        previous_subdirs: Mapping[str, str],
    ) -> None:
        """Sync partitions to ``subdirs``, which maps each value to the parent of ``column=value``.

        Partitions whose location matches ``previous_subdirs`` are skipped. Moved partitions are
        altered in place, not dropped and re-added, so readers never see a missing partition.
        """

        def get_location_sql(value: str) -> str:
            return sql_string_literal(
                f"{self._folder}/{subdirs[value]}/{column}={value}"
            )

        existing_values = self._partition_values()
        new_values = [value for value in subdirs if value not in existing_values]
        if clauses := [
            f"{_partition_spec(column, value)} LOCATION {get_location_sql(value)}"
            for value in new_values
        ]:
            self._alter("ADD IF NOT EXISTS " + " ".join(clauses))
        location_updates = [
            partial(
                self._alter,
                f"{_partition_spec(column, value)} SET LOCATION {get_location_sql(value)}",
            )
            for value in existing_values & subdirs.keys()
            if subdirs[value] != previous_subdirs.get(value)
        ]
        run_concurrently(self._spark, location_updates)
        self._drop_partitions(column, existing_values - subdirs.keys())

    def _drop_partitions(self, column: str, values: Collection[str]) -> None:
        if clauses := [_partition_spec(column, value) for value in values]:
            self._alter("DROP IF EXISTS " + ", ".join(clauses))

    def _partition_values(self) -> set[str]:
        partitions = self._spark.sql(f"SHOW PARTITIONS {self._name}").collect()
        return {partition.partition("=")[2] for (partition,) in partitions}

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self._name} {clause}")


def fingerprint(metadata: dict[str, Any]) -> str:
    """Return a short hash of table metadata for change detection."""
    return hashlib.sha256(json.dumps(metadata, default=str).encode()).hexdigest()[:16]


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(column: str, value: str) -> str:
    return f"PARTITION (`{column}` = {'NULL' if value == NULL_PARTITION else sql_string_literal(value)})"
