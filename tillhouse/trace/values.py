"""Distinct values before and after each conversion, with row counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import AMOUNT_COLUMNS, NAME_COLUMNS
from tillhouse.functions import casts
from tillhouse.functions.money import cents
from tillhouse.functions.text import title_case
from tillhouse.functions.times import to_utc_date
from tillhouse.jobs import job
from tillhouse.models.staging import read_staged
from tillhouse.sources.inputs import SOURCE_TABLE, read_input


def trace_values(df: DataFrame, convert: casts.Converter) -> DataFrame:
    """Return each column's distinct values with their converted values and row counts.

    All columns of ``df`` must have the same data type.
    """
    value_counts_df = (
        df.unpivot([], None, "column_name", "before")
        .groupBy("column_name", "before")
        .agg(F.count("*").alias("row_count"))
    )
    converted = convert(F.col("before"), dict(value_counts_df.dtypes)["before"])
    return value_counts_df.select(
        "column_name", "before", converted.alias("after"), "row_count"
    )


@job
def trace_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how staging normalizes each customer ID in the untyped extract."""
    return trace_values(
        _read_untyped_transactions(spark, data_dir, "customer_id"), casts.to_identifier
    )


@job
def trace_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how staging parses each timestamp in the untyped extract to UTC."""
    return trace_values(
        _read_untyped_transactions(spark, data_dir, "transaction_date"),
        casts.to_instant,
    )


@job
def trace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the sale day for each timestamp in the untyped extract; a UTC offset can shift it."""
    timestamps_df = _read_untyped_transactions(spark, data_dir, "transaction_date")
    return trace_values(
        timestamps_df, lambda col, dtype: to_utc_date(casts.to_instant(col, dtype))
    )


@job
def trace_whole_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the integer parsed from each quantity and points value in the untyped extract."""
    return trace_values(
        _read_untyped_transactions(spark, data_dir, "quantity", "loyalty_points"),
        casts.to_whole,
    )


@job
def trace_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the decimal parsed from each price and amount in the untyped extract."""
    return trace_values(
        _read_untyped_transactions(spark, data_dir, *AMOUNT_COLUMNS), casts.to_money
    )


@job
def trace_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each staged amount rounded to cents, as it would be reported without aggregation."""
    amounts_df = read_staged(spark, data_dir).select(*AMOUNT_COLUMNS)
    return trace_values(amounts_df, lambda amount, _: cents(amount))


@job
def trace_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the standardized form of each name in the source table."""
    names_df = read_input(spark, data_dir, SOURCE_TABLE).select(*NAME_COLUMNS)
    return trace_values(names_df, lambda name, _: title_case(name))


def _read_untyped_transactions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_input(spark, data_dir, "untyped_transactions").select(*columns)
