"""Casts from the types inferred by a loader to the warehouse data types.

Each converter takes a column and its type name, and returns null for values that can't be
converted. :func:`cast_strict` raises an error instead, regardless of the session's ANSI mode.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE
from tillhouse.functions.times import to_utc

Converter = Callable[[Column, str], Column]

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_FLOAT_TYPES = ("float", "double")

_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME_PATTERN = _HOUR_MINUTE_PATTERN + r":[0-5][0-9](?:\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = rf"(?:Z|[+-]{_HOUR_MINUTE_PATTERN})"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}{_TIMEZONE_PATTERN}?)?\z"


def to_text(value: Column, kind: str) -> Column:
    """Cast to string without trimming or normalizing."""
    return value if kind == "string" else value.cast("string")


def to_identifier(value: Column, kind: str) -> Column:
    """Cast an ID to string, removing any ``.0`` or exponent introduced by float conversion."""
    if kind in _FLOAT_TYPES:
        integer_value = F.when(value == F.rint(value), value.try_cast("decimal(38,0)"))
        return F.coalesce(integer_value.cast("string"), value.cast("string"))
    if kind in _INTEGER_TYPES:
        return value.cast("string")
    return F.regexp_replace(F.trim(value.cast("string")), r"\A([0-9]+)\.0\z", "$1")


def to_whole(value: Column, kind: str) -> Column:
    """Round to the nearest 64-bit integer, with ties rounded away from zero."""
    if kind == "string":
        return (
            _extract_numeric_string(value).try_cast("decimal(38,0)").try_cast("bigint")
        )
    if kind in _FLOAT_TYPES:
        # Spark rounds floats via a slow string conversion, and most values are already integers.
        return (
            F.when(value == F.rint(value), value)
            .otherwise(F.round(value))
            .try_cast("bigint")
        )
    return value if kind == "bigint" else F.round(value).try_cast("bigint")


def to_money(value: Column, kind: str) -> Column:
    """Cast to a decimal with scale 9, with ties rounded away from zero."""
    return (_extract_numeric_string(value) if kind == "string" else value).try_cast(
        MONEY_TYPE
    )


def to_instant(value: Column, kind: str) -> Column:
    """Cast to a UTC timestamp. Strings must be ISO dates or datetimes; no offset implies UTC."""
    if kind == "timestamp":
        return to_utc(value)
    if kind != "string":
        return value if kind == "timestamp_ntz" else value.cast("timestamp_ntz")
    trimmed = F.trim(value)
    local_ts = F.regexp_replace(trimmed, _TIMEZONE_PATTERN + r"\z", "").try_cast(
        "timestamp_ntz"
    )
    offset = F.regexp_substr(trimmed, F.lit(rf"[+-]{_HOUR_MINUTE_PATTERN}\z"))
    offset_interval = F.coalesce(offset, F.lit("00:00")).try_cast(
        "interval hour to minute"
    )
    return F.when(trimmed.rlike(_TIMESTAMP_PATTERN), local_ts - offset_interval)


def cast_strict(converter: Converter, column_name: str, kind: str) -> Column:
    """Convert a column, raising an error with the column name and value if a conversion fails."""
    value = F.col(column_name)
    converted = converter(value, kind)
    # Skip the check for casts that can't fail, since it would still block predicate pushdown.
    if converted is value or converter in (to_text, to_identifier):
        return converted
    message = F.concat(F.lit(f"cannot convert {column_name}: "), value.cast("string"))
    return F.coalesce(converted, F.when(value.isNotNull(), F.raise_error(message)))


def _extract_numeric_string(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_NUMBER_PATTERN), trimmed)
