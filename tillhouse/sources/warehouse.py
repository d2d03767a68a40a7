"""Warehouse with bronze, silver and gold table layers under a single root location."""

import hashlib
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.catalog import sql_string_literal
from tillhouse.sources.files import Files
from tillhouse.sources.inputs import RAW_LOG
from tillhouse.sources.logs import LogTable
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.tables import Table

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Schemas:
    """Catalog schema name for each layer. Unset layers fall back to ``default``."""

    bronze: str | None = "bronze"
    silver: str | None = "silver"
    gold: str | None = "gold"
    default: str = "default"

    def of(self, layer: str) -> str:
        """Return the layer's configured schema name, trimmed and with no prefix added."""
        name = (getattr(self, layer) or self.default).strip()
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(f"{name!r} is not a valid schema name")
        return name


class Warehouse:
    """Access to the bronze (ingested), silver (star schema, history) and gold (reporting) layers.

    A long-running writer, such as a stream, can pass ``expire_after`` as the retention period for
    data that it wrote and later overwrote; see :class:`Table`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schemas: Schemas | None = None,
        expire_after: timedelta | None = None,
    ) -> None:
        self.spark = spark
        self.location = Files(spark).absolute(location)
        self.schemas = schemas or Schemas()
        self.expire_after = expire_after
        self._created_schemas: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space with unique schema names."""
        suffix = uuid.uuid4().hex[:12]
        schemas = Schemas(*(f"{layer}_{suffix}" for layer in LAYERS))
        return cls(spark, scratch_folder(spark, "warehouse"), schemas)

    @cached_property
    def raw(self) -> LogTable:
        return self.log("bronze", RAW_LOG, day_of="ingestion_date")

    @cached_property
    def staging(self) -> Table:
        return self.table(
            "bronze", "stg_grocery_transactions", partition_by="ingestion_date"
        )

    @cached_property
    def quarantine(self) -> Table:
        return self.table(
            "bronze", "quarantined_transactions", partition_by="ingestion_date"
        )

    @cached_property
    def digest(self) -> Table:
        return self.table("silver", "member_totals")

    @cached_property
    def customers(self) -> Table:
        return self.table("silver", "dim_customers")

    @cached_property
    def stores(self) -> Table:
        return self.table("silver", "dim_stores")

    @cached_property
    def products(self) -> Table:
        return self.table("silver", "dim_products")

    @cached_property
    def fact(self) -> Table:
        return self.table(
            "silver",
            "fact_grocery_transactions",
            "sale_day",
            ("store_key", "product_key"),
        )

    @cached_property
    def customer_history(self) -> Table:
        return self.table("silver", "scd_customers", partition_by="closed_month")

    def table(
        self,
        layer: str,
        name: str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ) -> Table:
        full_name = self.full_name(layer, name)
        folder = self.folder(layer, name)
        return Table(
            self.spark, full_name, folder, partition_by, cluster_by, self.expire_after
        )

    def log(self, layer: str, name: str, day_of: str | None = None) -> LogTable:
        return LogTable(
            self.spark, self.full_name(layer, name), self.folder(layer, name), day_of
        )

    def publish_view(self, layer: str, name: str, query: str) -> DataFrame:
        """Create or replace a catalog view. Its query is evaluated on every read."""
        full_name = self.full_name(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {full_name} AS {query}")
        return self.spark.table(full_name)

    def scan(self, layer: str, name: str) -> DataFrame:
        """Read a catalog table or view by layer and name."""
        return self.spark.table(self.full_name(layer, name))

    def retired_folders(self) -> list[str]:
        """List the folders no longer referenced by any table; see :meth:`Table.retired_folders`."""
        files = Files(self.spark)
        return [
            folder
            for layer in LAYERS
            for name in files.names_in(f"{self.location}/{layer}")
            for folder in self.table(layer, name).retired_folders()
        ]

    def folder(self, layer: str, name: str) -> str:
        return f"{self.location}/{layer}/{_sanitize_table_name(name)}"

    def full_name(self, layer: str, name: str) -> str:
        """Return the schema-qualified table name, creating the layer's schema on first use."""
        schema = self.schemas.of(layer)
        if schema not in self._created_schemas:
            location = sql_string_literal(f"{self.location}/{layer}")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {location}"
            )
            self._created_schemas.add(schema)
        return f"`{schema}`.`{_sanitize_table_name(name)}`"


def _sanitize_table_name(name: str) -> str:
    """Return ``name`` if it is safe for catalogs and file systems, else a slug plus a hash."""
    if re.fullmatch(r"[a-z][a-z0-9_]{0,99}", name):
        return name
    slug = "_".join(re.findall(r"[a-z][a-z0-9]*", name.lower()))[:80] or "table"
    return f"{slug}_{hashlib.sha256(name.encode()).hexdigest()[:12]}"
