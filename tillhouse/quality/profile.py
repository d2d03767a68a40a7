"""Data profiling: column statistics and spelling variants of names."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    TimestampNTZType,
)

from tillhouse.columns import MEASURE_COLUMNS, NAME_COLUMNS
from tillhouse.functions.text import title_case
from tillhouse.jobs import job
from tillhouse.sources.inputs import RAW_LOG, read_input

# To profile all columns in one pass, each value is unpivoted into a field that fits it losslessly.
_SLOT_TYPES = {
    "text": "string",
    "whole": "bigint",
    "real": "double",
    "time": "timestamp_ntz",
}


def profile_columns(df: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Compute exact counts per column, plus max string lengths and timestamp and measure ranges."""
    cells = F.array(*(_to_cell_struct(field) for field in df.schema))
    value_counts = (
        df.select(F.inline(cells)).groupBy("column_name", *_SLOT_TYPES).count()
    )
    # Zero-count null placeholders give every column an output row, even if the table is empty.
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("count")
    )

    column_name = F.col("column_name")
    count = F.col("count")
    is_null = reduce(and_, (F.col(slot).isNull() for slot in _SLOT_TYPES))
    is_text = column_name.isin(
        [column for column, dtype in df.dtypes if dtype == "string"]
    )
    blank_count = F.when(is_text, F.when(F.trim("text") == "", count).otherwise(0))
    numeric_value = F.when(
        column_name.isin(list(measures)),
        F.coalesce("real", "whole", F.col("text").try_cast("double")),
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(is_null, count)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.sum(blank_count).alias("blank_count"),
            F.max(F.when(is_text, F.length("text"))).cast("bigint").alias("max_length"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
        )
    )


def spellings(lines: DataFrame) -> DataFrame:
    """Return each spelling variant of a store, product or aisle with its standardized name."""
    variants = (
        lines.unpivot([], list(NAME_COLUMNS), "column_name", "spelling")
        .filter(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("standard_name", title_case("spelling"))
    )
    variant_count = F.count("*").over(
        Window.partitionBy("column_name", "standard_name")
    )
    return variants.select(
        "column_name",
        "spelling",
        "standard_name",
        "row_count",
        variant_count.alias("spelling_count"),
    )


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null, blank and distinct counts and the value range of every raw column."""
    return profile_columns(read_input(spark, data_dir, RAW_LOG), MEASURE_COLUMNS)


@job
def name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which raw store, product and aisle spellings normalize to the same title-cased name."""
    return spellings(read_input(spark, data_dir, RAW_LOG))


def _to_cell_struct(field: StructField) -> Column:
    match field.dataType:
        case IntegralType():
            target_slot = "whole"
        case FloatType() | DoubleType():
            target_slot = "real"
        case DateType() | TimestampNTZType():
            target_slot = "time"
        case _:
            target_slot = "text"
    slots = (
        (F.col(field.name) if slot == target_slot else F.lit(None))
        .cast(dtype)
        .alias(slot)
        for slot, dtype in _SLOT_TYPES.items()
    )
    return F.struct(F.lit(field.name).alias("column_name"), *slots)
