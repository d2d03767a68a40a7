"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup

_BANDS_PER_DOUBLING = 4


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_key(id_col: str, *content_cols: str) -> Column:
    """Build a join key that distinguishes documents even if their ids are duplicated or null."""
    digest = F.xxhash64(*content_cols, *(F.isnull(name) for name in content_cols))
    return F.struct(F.col(id_col).alias("id"), digest.alias("digest"))


def lookup_documents(keys: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Return one row of ``docs``, matched on ``key``, for each row of the single-column ``keys``.

    Deduplication and the join share a single shuffle of the documents. This requires both join keys
    to have exactly the same type, including field nullability.
    """
    key_col = unique_column_name(docs, "_key")
    unique_docs = docs.withColumn(
        key_col, key.cast(keys.schema[0].dataType)
    ).dropDuplicates([key_col])
    return unique_docs.join(keys.toDF(key_col), key_col).drop(key_col)


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the given struct fields as columns, replacing existing columns with the same names."""
    struct_col = unique_column_name(df, "_fields")
    fields = {name: F.col(struct_col)[name] for name in field_names}
    return (
        df.withColumn(struct_col, struct)
        .drop(*fields)
        .withColumns(fields)
        .drop(struct_col)
    )


def collect_top_rows(df: DataFrame, value_col: str, limit: int) -> pa.Table:
    """Collect all rows above a threshold on ``value_col``, chosen to return at most ``limit`` rows.

    Values must be positive. The threshold comes from a log-scale histogram to avoid sorting rows.
    """
    bucket = F.floor(F.log2(value_col) * _BANDS_PER_DOUBLING)
    for bucket_id, row_count in sorted(
        df.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= row_count
        if limit < 0:
            return df.filter(bucket > bucket_id).toArrow()
    return df.toArrow()


def add_lookup_sums(
    df: DataFrame, id_col: str, array_col: str, lookup_df: DataFrame, key_col: str
) -> DataFrame:
    """Look up each key of ``array_col`` in ``lookup_df`` and add the matched values to the row.

    Each non-key column of ``lookup_df`` is summed into the column of ``df`` with the same name.
    ``id_col`` must be unique.
    """
    value_cols = [name for name in lookup_df.columns if name != key_col]
    matched = lookup(
        df.select(id_col, F.explode(array_col).alias(key_col)), lookup_df, [key_col]
    )
    sums = matched.groupBy(id_col).agg(
        F.struct(*(F.sum(name).alias(name) for name in value_cols)).alias(array_col)
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col(array_col)[name], F.lit(0))
        for name in value_cols
    }
    return (
        df.drop(array_col)
        .join(sums, id_col, "left")
        .withColumns(totals)
        .drop(id_col, array_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
