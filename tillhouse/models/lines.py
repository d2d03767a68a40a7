"""Validation and deduplication of receipt lines."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import INGESTION_ORDER, LINE_KEY, LINE_KEY_BY_TIME, NAME_COLUMNS
from tillhouse.functions.keys import instant_text, surrogate_key
from tillhouse.functions.times import to_utc_date
from tillhouse.operators.latest import latest_per_key

# Columns required for dimension lookups, mapped to the rejection reason when each is null.
REFERENCES = {
    "customer_id": "no_customer",
    "store_name": "no_store",
    "product_name": "no_product",
    "aisle": "no_aisle",
}


def has_references() -> Column:
    """True if customer, store, product and aisle are all non-null. Empty strings are allowed."""
    return _all_not_null(REFERENCES)


def has_valid_amount() -> Column:
    """True if the net amount is non-negative; null if the amount is null."""
    return F.col("final_amount") >= 0


def is_valid() -> Column:
    """True if a line qualifies for the fact table. ``transaction_date`` may be null."""
    return has_references() & has_valid_amount()


def transaction_key() -> Column:
    """Build a line's surrogate key. Names aren't standardized, so each spelling has its own key."""
    return surrogate_key(
        *(
            instant_text(F.col(name)) if name == "transaction_date" else name
            for name in LINE_KEY
        )
    )


def with_sale_day(lines: DataFrame) -> DataFrame:
    return lines.withColumn("sale_day", to_utc_date("transaction_date"))


def filter_named_lines(lines: DataFrame, name_cols: Sequence[str]) -> DataFrame:
    """Return the lines where all of ``name_cols`` are non-null."""
    # fillna changes no values here. It marks the columns as non-nullable, so that a join on the
    # title-cased names doesn't evaluate them a second time for a null check.
    return lines.filter(_all_not_null(name_cols)).fillna("", list(name_cols))


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that qualify for the fact table."""
    return filter_named_lines(lines.filter(is_valid()), NAME_COLUMNS)


def current_lines(staged: DataFrame) -> DataFrame:
    """Return the latest valid version of each line. Invalid corrections are ignored."""
    return latest_per_key(filter_valid_lines(staged), LINE_KEY_BY_TIME, INGESTION_ORDER)


def _all_not_null(columns: Iterable[str]) -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in columns))
