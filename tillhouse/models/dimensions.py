"""The customer, store and product dimensions. Each is built from all staged rows, valid or not."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrently import run_concurrently
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.money import mean_cents
from tillhouse.jobs import job
from tillhouse.models.sales import totals_by
from tillhouse.models.staging import read_staged
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.sizing import repartition_if_small
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

# The natural key of each dimension. It identifies a member once the names are title-cased.
NATURAL_KEYS = {
    "customer": ("customer_id",),
    "store": ("store_name",),
    "product": ("product_name", "aisle"),
}
_DIMENSION_BY_COLUMN = {
    name: kind for kind, names in NATURAL_KEYS.items() for name in names
}

# A customer's loyalty points come from their last line when ordered by these columns.
POINTS_ORDER = ("transaction_date", "_ingested_at", "loyalty_points")


class Dimensions(NamedTuple):
    customer: DataFrame
    store: DataFrame
    product: DataFrame


def with_surrogate_key(members: DataFrame, kind: str) -> DataFrame:
    """Prepend the dimension's surrogate key column, such as ``store_key``."""
    return members.select(surrogate_key(*NATURAL_KEYS[kind]).alias(f"{kind}_key"), "*")


def get_latest_points(lines: DataFrame) -> DataFrame:
    """Return the latest line's timestamps and points per customer, including the unknown one."""
    return latest_per_key(
        lines.select("customer_id", *POINTS_ORDER), ["customer_id"], POINTS_ORDER
    )


def extract_prices(staged: DataFrame) -> DataFrame:
    """Return the price of each line with a product name as ``price_sum`` and ``price_count``."""
    price = F.col("unit_price")
    return staged.filter(F.col("product_name").isNotNull()).select(
        *NATURAL_KEYS["product"],
        price.alias("price_sum"),
        price.isNotNull().cast("bigint").alias("price_count"),
    )


def customers_of(staged: DataFrame) -> DataFrame:
    """Return one row per customer, including the unknown one, with their latest loyalty points."""
    return with_surrogate_key(
        get_latest_points(staged).select("customer_id", "loyalty_points"), "customer"
    )


def stores_of(staged: DataFrame) -> DataFrame:
    """One row per title-cased store name."""
    stores = totals_by(staged.filter(F.col("store_name").isNotNull()), ["store_name"])
    return with_surrogate_key(stores.select("store_name"), "store")


def products_of(staged: DataFrame) -> DataFrame:
    """Return one row per title-cased product and aisle, with its unweighted mean unit price.

    A product sold in two aisles has two rows, and a null aisle counts as a separate aisle.
    """
    return build_products_from_prices(extract_prices(staged))


def build_products_from_prices(prices: DataFrame) -> DataFrame:
    """Like :func:`products_of`, but from :func:`extract_prices` rows, optionally pre-aggregated."""
    natural_key = NATURAL_KEYS["product"]
    totals = totals_by(
        prices, natural_key, price_sum="price_sum", price_count="price_count"
    )
    mean_price = mean_cents("price_sum", "price_count").alias("avg_unit_price")
    return with_surrogate_key(totals.select(*natural_key, mean_price), "product")


def member_totals(
    staged: DataFrame, *group_cols: str, kinds: Sequence[str] = tuple(NATURAL_KEYS)
) -> DataFrame:
    """Compute the aggregates needed to build the three dimensions in a single pass.

    Returns one row per member ``kind``, spelling and ``group_cols``, with its ``line_count``, a
    customer's ``latest`` line and a product's price sum. Columns of the other kinds are null.
    With fewer ``kinds``, only the columns that those need are read.
    """

    def when_kind(kind: str, value: Column) -> Column:
        return F.when(F.col("kind") == kind if kind in kinds else F.lit(False), value)

    lines = staged.select(
        *group_cols, *_DIMENSION_BY_COLUMN, *POINTS_ORDER, "unit_price"
    )
    kind_col = F.explode(F.lit(list(kinds))) if len(kinds) > 1 else F.lit(kinds[0])
    member_rows = lines.withColumn("kind", kind_col).select(
        *group_cols,
        "kind",
        *(
            when_kind(kind, F.col(name)).alias(name)
            for name, kind in _DIMENSION_BY_COLUMN.items()
        ),
        F.lit(1).alias("line_count"),
        when_kind("customer", F.struct(*POINTS_ORDER)).alias("latest"),
        when_kind("product", F.col("unit_price")).alias("price_sum"),
        when_kind("product", F.isnotnull("unit_price").cast("int")).alias(
            "price_count"
        ),
    )
    return merge_totals(member_rows, *group_cols)


def merge_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Merge partial :func:`member_totals` into overall totals."""
    sums = (
        F.sum(name).alias(name) for name in ("line_count", "price_sum", "price_count")
    )
    return totals.groupBy(*_DIMENSION_BY_COLUMN, "kind", *group_cols).agg(
        F.max("latest").alias("latest"), *sums
    )


def rebuild_dimensions(warehouse: Warehouse, staged: DataFrame) -> Dimensions:
    """Rebuild the three dimension tables from ``staged`` and return them."""
    return write_dimensions(warehouse, materialize_member_totals(staged))


def materialize_member_totals(staged: DataFrame) -> DataFrame:
    """Write :func:`member_totals` to a scratch table for dimension builds and key lookups."""
    return materialize(member_totals(repartition_if_small(staged)), "member-totals")


def write_dimensions(warehouse: Warehouse, totals: DataFrame) -> Dimensions:
    """Build the dimensions from :func:`member_totals` and overwrite their tables concurrently."""
    dimensions = Dimensions(
        customers_of(
            totals.filter(F.col("kind") == "customer").select("customer_id", "latest.*")
        ),
        stores_of(totals),
        build_products_from_prices(totals.dropna(subset="product_name")),
    )
    pairs = zip(_dimension_tables(warehouse), dimensions, strict=True)
    writes = [partial(table.replace, df) for table, df in pairs]
    return Dimensions(*run_concurrently(warehouse.spark, writes))


def read_dimensions(warehouse: Warehouse) -> Dimensions:
    return Dimensions(*(table.read() for table in _dimension_tables(warehouse)))


@job
def dim_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the customer dimension with a stable key and the latest points per customer."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.customers.replace(customers_of(read_staged(spark, data_dir)))


@job
def dim_stores(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace the store dimension, merging names that differ only in case."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.stores.replace(stores_of(read_staged(spark, data_dir)))


@job
def dim_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the product dimension with a stable key and a mean price per product and aisle."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.products.replace(products_of(read_staged(spark, data_dir)))


def _dimension_tables(warehouse: Warehouse) -> tuple[Table, Table, Table]:
    return warehouse.customers, warehouse.stores, warehouse.products
