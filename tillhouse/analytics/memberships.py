"""Distinct group memberships derived from sales, with names dictionary-encoded as integer IDs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import title_case
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import number_rows
from tillhouse.sources.scratch import materialize


class Memberships(NamedTuple):
    """Distinct ``(group, member)`` pairs in ``rows``; a ``(member, name)`` lookup in ``names``."""

    rows: DataFrame
    names: DataFrame


def build_memberships(
    sales_df: DataFrame, group_col: str, name_col: str
) -> Memberships:
    """Return the distinct title-cased ``name_col`` values for each non-null ``group_col`` value.

    Member IDs are assigned in name order, so comparing IDs is equivalent to comparing names.
    """
    lines_df = sales_df.filter(F.col(group_col).isNotNull()).select(
        F.col(group_col).alias("group"), F.col(name_col).alias("spelling")
    )
    spellings_df = (
        lines_df.select("spelling")
        .distinct()
        .withColumn("name", title_case("spelling"))
    )
    spellings_df = number_rows(spellings_df, ["name", "spelling"], "number").withColumn(
        "member", F.min("number").over(Window.partitionBy("name"))
    )
    encoded_df = lookup(
        lines_df, spellings_df.select("spelling", "member"), ["spelling"]
    ).drop("spelling")
    names_df = spellings_df.groupBy("name").agg(F.min("number").alias("member"))
    return Memberships(
        materialize(encoded_df.distinct(), "memberships"),
        names_df.select("member", "name"),
    )
