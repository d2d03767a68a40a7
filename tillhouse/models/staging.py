"""Staging: the raw log cast to a fixed schema, with one staged row per raw row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import AMOUNT_COLUMNS
from tillhouse.functions import casts
from tillhouse.functions.text import concat_matching_names
from tillhouse.functions.times import with_utc_timestamps
from tillhouse.jobs import job
from tillhouse.models.lines import has_valid_amount
from tillhouse.operators.sizing import repartition_if_small
from tillhouse.sources.inputs import RAW_LOG, read_input
from tillhouse.sources.partitions import (
    in_partitions,
    parse_partition_day,
    with_concurrent_writers,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

CONVERTERS = {
    "customer_id": casts.to_identifier,
    "store_name": casts.to_text,
    "transaction_date": casts.to_instant,
    "aisle": casts.to_text,
    "product_name": casts.to_text,
    "quantity": casts.to_whole,
    **dict.fromkeys(AMOUNT_COLUMNS, casts.to_money),
    "loyalty_points": casts.to_whole,
}


class ConversionError(ValueError):
    """Raised when an extract contains values that can't be cast to the staging types."""


def stage(
    raw: DataFrame, keep: Sequence[str] = ("_ingested_at", "ingestion_date")
) -> DataFrame:
    """Cast every row to the staging schema. A value that can't be cast fails the job.

    No rows are dropped and no values are trimmed or recomputed. Columns outside the schema are
    passed through only if listed in ``keep``.
    """
    dtypes = dict(raw.dtypes)
    typed_cols = (
        casts.cast_strict(convert, name, dtypes[name]).alias(name)
        for name, convert in CONVERTERS.items()
    )
    return with_utc_timestamps(raw.select(*typed_cols, *keep))


def stage_leniently(raw: DataFrame) -> DataFrame:
    """Like :func:`stage`, but a value that can't be cast becomes null.

    ``bad_columns`` is a comma-separated list of the failed columns; ``original`` holds the raw row.
    """
    dtypes = dict(raw.dtypes)
    typed_df = raw.select(
        F.struct(*raw.columns).alias("original"),
        *(
            convert(F.col(name), dtypes[name]).alias(name)
            for name, convert in CONVERTERS.items()
        ),
    )
    cast_failed = {
        name: F.col("original")[name].isNotNull() & F.col(name).isNull()
        for name in CONVERTERS
    }
    return typed_df.withColumn("bad_columns", concat_matching_names(cast_failed))


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log in ``data_dir`` and stage it on the fly."""
    return stage(read_input(spark, data_dir, RAW_LOG))


def read_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`read_staged`, but excluding rows with a null or negative net amount.

    A filter on a cast column is not pushed down to Parquet, so a looser filter is applied before
    the cast. It keeps every amount that may round to zero.
    """
    raw = read_input(spark, data_dir, RAW_LOG)
    if dict(raw.dtypes)["final_amount"] == "double":
        raw = raw.filter(F.col("final_amount") > -1e-9)
    return stage(raw).filter(has_valid_amount())


def rebuild_staging(
    warehouse: Warehouse, *, full: bool = False, quarantine: bool = False
) -> None:
    """Rebuild the staging table from the warehouse's raw log.

    Each daily partition is committed with a fingerprint of its raw files. Unchanged partitions are
    skipped, and those appended to, corrected or removed in the log are synced. Pass ``full`` to
    restage all partitions, for example after changing a type.

    A value that can't be cast fails the job, unless the warehouse has a quarantine table to route
    its row to. Pass ``quarantine`` to create one.
    """
    raw = warehouse.raw.read()
    staging = warehouse.staging
    fingerprints = warehouse.raw.day_marks()
    staged_fingerprints = None if full else staging.version().notes.get("raw_marks")
    changed = fingerprints.items() ^ (staged_fingerprints or {}).items()
    changed_days = {parse_partition_day(day) for day, _ in changed}
    if staged_fingerprints is not None and not changed_days:
        return

    def write_table(table: Table, df: DataFrame) -> None:
        df = with_concurrent_writers(df)
        if staged_fingerprints is None:
            table.replace(df, regroup=False, raw_marks=fingerprints)
        else:
            df = df.filter(in_partitions("ingestion_date", changed_days))
            table.replace_partitions(
                df, changed_days, regroup=False, raw_marks=fingerprints
            )

    if quarantine or warehouse.quarantine.exists():
        checked = stage_leniently(raw)
        is_clean = F.col("bad_columns") == ""
        write_table(
            warehouse.quarantine,
            checked.filter(~is_clean).select("original.*", "bad_columns"),
        )
        raw = checked.filter(is_clean).select("original.*")
    write_table(staging, stage(raw))


@job
def stage_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the typed staging table with the rows of the raw log."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.staging.replace(read_staged(spark, data_dir))


@job
def stage_untyped_transactions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Cast a string-typed extract to the staging schema and report the failed columns per row.

    Clean rows go to a staging table, and the rest go to a quarantine table in their raw form. With
    ``strict``, any failed cast raises :class:`ConversionError` and nothing is written.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    extract = repartition_if_small(read_input(spark, data_dir, "untyped_transactions"))
    checked = materialize(stage_leniently(extract), "typed")
    typed_df = checked.select("original.row_id", *CONVERTERS, "bad_columns")
    is_clean = F.col("bad_columns") == ""
    invalid_df = checked.filter(~is_clean).select("original.*", "bad_columns")
    if strict and (invalid_row := invalid_df.first()):
        raise ConversionError(
            f"row {invalid_row.row_id} has unusable {invalid_row.bad_columns}"
        )
    clean_df = typed_df.filter(is_clean).drop("bad_columns")
    warehouse.table("bronze", "stg_untyped_transactions").replace(clean_df)
    warehouse.table("bronze", "quarantined_untyped_transactions").replace(invalid_df)
    return typed_df
