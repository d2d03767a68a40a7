"""Lossless column packing to reduce shuffle size.

Hex digests and wide decimals make up most of a fact row, and they compress poorly in a shuffle.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.functions.money import MONEY_TYPE

_DIGEST_BYTES = 16
_CENTS_TYPE = "decimal(18,2)"


def key_bytes_sql(key: str) -> str:
    """Return SQL that packs a hex MD5 into 16 bytes. Other strings are padded to over 16 bytes."""
    digest_sql = (
        f"if(octet_length({key}) = 32 AND lower({key}) = {key}, unhex({key}), NULL)"
    )
    padded_sql = f"concat(cast({key} as binary), X'{'00' * (_DIGEST_BYTES + 1)}')"
    return f"coalesce({digest_sql}, {padded_sql})"


def pack_columns(df: DataFrame, grouping_columns: Collection[str] = ()) -> DataFrame:
    """Pack ``*_key`` columns as binary, and money as decimal(18,2) with a string fallback if lossy.

    ``grouping_columns`` are never split into two columns, so rows can still be grouped by them.
    """
    columns = {}
    for name, dtype in df.dtypes:
        if dtype == "string" and name.endswith("_key") and name.isidentifier():
            columns[name] = F.expr(key_bytes_sql(f"`{name}`"))
        elif (
            dtype == MONEY_TYPE and name not in grouping_columns and name.isidentifier()
        ):
            amount = F.col(name)
            columns[name] = packed_amount = amount.try_cast(_CENTS_TYPE)
            columns[_exact_column_name(name)] = F.when(
                ~packed_amount.eqNullSafe(amount), amount.cast("string")
            )
    return df.withColumns(columns)


def unpack_columns(df: DataFrame, original_fields: Iterable[StructField]) -> DataFrame:
    """Reverse :func:`pack_columns` for the given fields of the original schema."""
    dtypes, columns = dict(df.dtypes), {}
    for field in original_fields:
        name = field.name
        type_change = (field.dataType.simpleString(), dtypes[name])
        if type_change == ("string", "binary"):
            num_bytes = F.length(name)
            unpadded = F.substring(name, F.lit(1), num_bytes - _DIGEST_BYTES - 1).cast(
                "string"
            )
            columns[name] = F.when(
                num_bytes == _DIGEST_BYTES, F.lower(F.hex(name))
            ).otherwise(unpadded)
        elif type_change == (MONEY_TYPE, _CENTS_TYPE):
            columns[name] = F.coalesce(
                F.col(_exact_column_name(name)).cast(MONEY_TYPE),
                F.col(name).cast(MONEY_TYPE),
            )
    return df.withColumns(columns).drop(*map(_exact_column_name, columns))


def _exact_column_name(name: str) -> str:
    return f"_exact_{name}"
