"""Surrogate keys: deterministic hashes of natural keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Changing the separator or null placeholder breaks compatibility with keys stored elsewhere.
KEY_SEPARATOR = "-"
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*key_columns: Column | str) -> Column:
    """Return the lowercase hex MD5 of the key columns, concatenated as strings.

    Format timestamps with :func:`instant_text` first. The separator is not escaped, so
    ``("a-b", "c")`` and ``("a", "b-c")`` collide.
    """
    columns = [
        F.col(column) if isinstance(column, str) else column for column in key_columns
    ]
    strings = [
        F.coalesce(column.cast("string"), F.lit(NULL_MARKER)) for column in columns
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *strings))


def instant_text(instant: Column) -> Column:
    """Write a UTC time like ``2025-01-01 09:30:00.250+00``, with 0, 3 or 6 fraction digits."""
    text = instant.cast("string")
    dot_pos = F.instr(text, ".")
    missing_digits = F.when(dot_pos > 0, F.pmod(dot_pos - F.length(text), 3)).otherwise(
        0
    )
    return F.concat(text, F.repeat(F.lit("0"), missing_digits), F.lit("+00"))
