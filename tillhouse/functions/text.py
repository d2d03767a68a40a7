"""Case normalization for store, product and aisle names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import NAME_COLUMNS

# Word delimiters other than the space: the remaining ASCII whitespace and these punctuation marks.
_WORD_DELIMITER_PATTERN = r'[\t\n\x0B\f\r\[\]{}()/|\\<>!?@"^#$&~_,.:;*%+\-]'


def title_case(text: Column | str) -> Column:
    """Uppercase the first letter of each word and lowercase the rest, without trimming.

    ``initcap`` only treats spaces as delimiters, so a temporary ``"_ "`` marker is inserted after
    all other delimiters. The underscore is itself a delimiter, so removing the markers preserves
    any ``"_ "`` in the input. Unlike splitting into words, this supports whole-stage codegen.
    """
    marked_text = F.regexp_replace(text, _WORD_DELIMITER_PATTERN, "$0_ ")
    return F.replace(F.initcap(marked_text), F.lit("_ "), F.lit(""))


def standard_name(column: str) -> Column:
    """Return the column in title case if it is in ``NAME_COLUMNS``, otherwise unchanged."""
    return title_case(column) if column in NAME_COLUMNS else F.col(column)


def standardize_names(df: DataFrame) -> DataFrame:
    """Title-case any store, product and aisle name columns present in ``df``."""
    return df.withColumns(
        {name: title_case(name) for name in NAME_COLUMNS if name in df.columns}
    )


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names whose conditions are true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
