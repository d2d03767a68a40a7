"""The sales summary: seven metrics per store, product, aisle and day."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import INGESTION_ORDER, LINE_KEY_BY_TIME, NAME_COLUMNS
from tillhouse.concurrently import run_concurrently
from tillhouse.functions.money import CENTS_TYPE, mean_cents_sql
from tillhouse.functions.text import standardize_names
from tillhouse.jobs import job
from tillhouse.models.dimensions import rebuild_dimensions
from tillhouse.models.fact import current_facts
from tillhouse.models.lines import current_lines, is_valid, with_sale_day
from tillhouse.models.staging import read_staged, read_staged_sales
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.upsert import filter_after_watermark, upsert
from tillhouse.sources.narrow import key_bytes_sql
from tillhouse.sources.warehouse import Warehouse

SUMMARY_VIEW = "mart_sales_summary"

_SUM_COLUMNS = (
    "quantity",
    "total_amount",
    "discount_amount",
    "final_amount",
    "loyalty_points",
)

# Metric expressions over a group's ``line_count`` and exact sums. They are written as SQL so
# that the stored view and the DataFrame versions share one definition.
METRICS = {
    "total_transactions": "line_count",
    "total_items_sold": "quantity",
    "total_revenue": f"cast(round(total_amount, 2) as {CENTS_TYPE})",
    "total_discount": f"cast(round(discount_amount, 2) as {CENTS_TYPE})",
    "net_revenue": f"cast(round(final_amount, 2) as {CENTS_TYPE})",
    "avg_basket_value": mean_cents_sql("final_amount", "line_count"),
    "total_loyalty_pts": "loyalty_points",
}


def summarise(lines: DataFrame) -> DataFrame:
    """Summarise current lines without using the star schema, adding ``last_ingestion_date``."""
    totals = (
        standardize_names(with_sale_day(lines))
        .groupBy(*NAME_COLUMNS, "sale_day")
        .agg(
            F.count("*").alias("line_count"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            F.max("ingestion_date").alias("last_ingestion_date"),
        )
    )
    return totals.select(
        "store_name",
        "product_name",
        F.col("aisle").alias("product_aisle"),
        F.col("sale_day").alias("transaction_date"),
        *(F.expr(metric).alias(name) for name, metric in METRICS.items()),
        "last_ingestion_date",
    )


def read_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw log in ``data_dir`` in a single query plan, materializing nothing."""
    return summarise(current_lines(read_staged_sales(spark, data_dir))).drop(
        "last_ingestion_date"
    )


def publish_summary(warehouse: Warehouse) -> DataFrame:
    """Publish the summary as a gold view that always reflects the current fact and dimensions.

    The fact table is aggregated by its clustering keys before the dimension joins. The keys are
    shuffled as binary, which is half the size of their string form.
    """
    sums = ", ".join(f"sum({name}) AS {name}" for name in _SUM_COLUMNS)
    metrics = ", ".join(f"{metric} AS {name}" for name, metric in METRICS.items())
    fact, stores, products = (
        table.registered_name()
        for table in (warehouse.fact, warehouse.stores, warehouse.products)
    )
    store_key, product_key = (
        f"{key_bytes_sql(f'{kind}_key')} AS {kind}" for kind in ("store", "product")
    )
    query = f"""
        SELECT store_name, product_name, aisle AS product_aisle, sale_day AS transaction_date,
               {metrics}
        FROM (SELECT sale_day, store, product, aisle, count(*) AS line_count, {sums}
              FROM (SELECT sale_day, {store_key}, {product_key}, aisle, {", ".join(_SUM_COLUMNS)} FROM {fact})
              GROUP BY sale_day, store, product, aisle)
        JOIN (SELECT {store_key}, store_name FROM {stores}) USING (store)
        JOIN (SELECT {product_key}, product_name, aisle FROM {products}) USING (product, aisle)
    """
    return warehouse.publish_view("gold", SUMMARY_VIEW, query)


def with_dashboard_row_number(summary: DataFrame) -> DataFrame:
    """Add ``row_no``, ordered by date descending, then net revenue descending, then names."""
    sort_cols = [
        F.desc_nulls_last("transaction_date"),
        F.desc("net_revenue"),
        "store_name",
        "product_name",
        "product_aisle",
    ]
    return number_rows(summary, sort_cols, "row_no").select("row_no", *summary.columns)


class MaterializedSummary:
    """The summary materialized as a table, for consumers that need lower latency than the view.

    The current lines are stored in a companion table. Sale days with new rows are recomputed from
    it, so corrections replace the original values and rounding errors don't accumulate.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.lines = warehouse.table("silver", "current_lines", "sale_day")
        self.table = warehouse.table("gold", "sales_summary", "transaction_date")

    def apply(self, staged: DataFrame) -> None:
        """Idempotently upsert staged rows, old or new, and refresh the affected sale days."""
        batch = with_sale_day(staged.filter(is_valid()))
        days = upsert(self.lines, batch, LINE_KEY_BY_TIME, INGESTION_ORDER).partitions
        if days or not self.table.exists():
            self.table.replace_partitions(
                summarise(self.lines.read_partitions(days)), days
            )

    def catch_up(self, staged: DataFrame) -> None:
        """Apply the rows ingested after the summary's latest ingestion date."""
        if self.table.exists():
            loaded = self.table.read().select(
                F.col("last_ingestion_date").alias("ingestion_date")
            )
            staged = filter_after_watermark(staged, loaded, "ingestion_date")
        self.apply(staged)


@job
def sales_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the star schema from the raw log and publish the daily sales view over it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    writes = [
        partial(
            warehouse.fact.replace, current_facts(read_staged_sales(spark, data_dir))
        ),
        partial(rebuild_dimensions, warehouse, read_staged(spark, data_dir)),
    ]
    run_concurrently(spark, writes)
    return publish_summary(warehouse)


@job
def sales_summary_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full sales summary with row numbers for dashboard pagination."""
    return with_dashboard_row_number(read_summary(spark, data_dir))


@job
def sales_summary_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    catch_up_from: date = date(2025, 3, 17),
) -> DataFrame:
    """Materialize the summary of the log before ``catch_up_from``, then update it with the rest."""
    summary = MaterializedSummary(warehouse or Warehouse.scratch(spark))
    staged = read_staged(spark, data_dir)
    summary.catch_up(staged.filter(F.col("ingestion_date") < catch_up_from))
    summary.catch_up(staged)
    return summary.table.read()
