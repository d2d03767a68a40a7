"""Incremental nightly refresh of the dimensions, avoiding a full scan of staging.

The digest table persists :func:`~tillhouse.models.dimensions.member_totals`. Merging it with the
totals of new ingestion days gives the totals for all days. The newest day's totals are stored as
separate rows, so that a second load on that day replaces only those.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import job
from tillhouse.models.dimensions import (
    Dimensions,
    member_totals,
    merge_totals,
    write_dimensions,
)
from tillhouse.models.staging import read_staged
from tillhouse.sources.partitions import parse_partition_day, get_partition_values
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


def refresh_dimensions(warehouse: Warehouse) -> Dimensions:
    """Overwrite the three dimensions so that they reflect the entire staging table."""
    return write_dimensions(
        warehouse, _refresh_digest(warehouse.digest, warehouse.staging)
    )


@job
def dimensions_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    catch_up_from: date = date(2025, 3, 17),
) -> DataFrame:
    """Build the dimensions from the log before ``catch_up_from``, then add the rest incrementally.

    Returns the members of all three dimensions, labelled by a ``dimension`` column.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    staged = read_staged(spark, data_dir)
    is_new = F.col("ingestion_date") >= catch_up_from
    if not warehouse.staging.exists():
        warehouse.staging.replace(staged.filter(~is_new))
        refresh_dimensions(warehouse)
    new_rows = staged.filter(is_new)
    warehouse.staging.replace_partitions(
        new_rows, get_partition_values(new_rows, "ingestion_date")
    )
    members = (
        df.withColumnRenamed(f"{kind}_key", "member_key").select(
            F.lit(kind).alias("dimension"), "*"
        )
        for kind, df in refresh_dimensions(warehouse)._asdict().items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), members)


def _refresh_digest(digest: Table, staging: Table) -> DataFrame:
    """Merge new days into the digest, or rebuild it if an older day was restaged or removed.

    Each commit records the staging partition folders that the digest covers. A restaged day gets a
    new folder, so changes are detected from metadata alone and no day is counted twice.
    """
    folders = staging.version().subfolders
    metadata = digest.version().notes
    processed, previous_newest_day = metadata.get("folders", {}), metadata.get("newest")
    stale_days = {
        day for day, folder in processed.items() if folders.get(day) != folder
    }
    if not stale_days <= {previous_newest_day}:
        processed = {}
    pending = [
        parse_partition_day(day)
        for day in folders
        if folders[day] != processed.get(day)
    ]
    if processed and not stale_days and not pending:
        return digest.read()

    newest_day = max(filter(None, pending), default=date.max)
    df = staging.read_partitions(pending)
    is_newest = F.col("ingestion_date").eqNullSafe(newest_day)
    totals = _scan_member_totals(df.withColumn("newest", is_newest), "newest")
    if processed:
        existing = (
            digest.read().filter(~F.col("newest")) if stale_days else digest.read()
        )
        totals = merge_totals(
            totals.unionByName(existing.withColumn("newest", F.lit(False))), "newest"
        )
    return digest.replace(totals, folders=folders, newest=newest_day)


def _scan_member_totals(stored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the member totals of a stored table in two scans over different columns.

    Finding a customer's ``latest`` line makes Spark sort each task's whole input. Only the customer
    columns go through that sort; stores and products are aggregated by spelling without one.
    """
    customer_totals = member_totals(stored_df, *group_cols, kinds=["customer"])
    name_totals = member_totals(
        stored_df, *group_cols, kinds=["store", "product"]
    ).drop("latest")
    return customer_totals.unionByName(name_totals, allowMissingColumns=True)
