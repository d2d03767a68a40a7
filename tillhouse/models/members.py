"""Dimension lookups that resolve each line's customer, store and product."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.concurrently import run_concurrently
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.text import standard_name
from tillhouse.models.dimensions import NATURAL_KEYS
from tillhouse.operators.lookup import lookup
from tillhouse.operators.sizing import fits_broadcast, repartition_if_small
from tillhouse.sources.scratch import materialize

_COMMON_SPELLINGS = 100_000


def with_dimension_members(
    lines: DataFrame, totals: DataFrame | None = None, **dimensions: DataFrame
) -> DataFrame:
    """Add a struct column per dimension, such as ``store``, with the member's key and names.

    Unmatched lines are dropped. Each distinct spelling is looked up once and the result is joined
    back to the lines. To avoid scanning the lines for their spellings, pass ``totals``: the
    :func:`~tillhouse.models.dimensions.member_totals` of the lines or any superset of them.
    """
    totals = lines.withColumn("line_count", F.lit(1)) if totals is None else totals
    lookups = [
        partial(_resolve_spellings, totals, kind, df) for kind, df in dimensions.items()
    ]
    resolved = dict(
        zip(dimensions, run_concurrently(lines.sparkSession, lookups), strict=True)
    )
    lines = repartition_if_small(lines)
    for kind, spellings in resolved.items():
        lines = _with_dimension_member(lines, kind, spellings)
    return lines


def derive_member(kind: str) -> Column:
    """Derive the key and standardized names that a rebuilt dimension will have for a line."""
    names = {name: standard_name(name) for name in NATURAL_KEYS[kind]}
    key = surrogate_key(*names.values()).alias(f"{kind}_key")
    return F.struct(key, *(value.alias(name) for name, value in names.items()))


def _with_dimension_member(
    lines: DataFrame, kind: str, spellings: DataFrame
) -> DataFrame:
    """Join each line to the member resolved for its spelling, dropping unmatched lines.

    Joining a lookup table that is too large to broadcast would shuffle all lines. In that case only
    the exceptions are joined: spellings that don't resolve to exactly their :func:`derive_member`.
    """
    natural_key = NATURAL_KEYS[kind]
    member = F.col(kind)

    def join_spellings(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        return lookup(
            df, lookup_df.drop("line_count"), natural_key, how, lookup_df, "line_count"
        )

    matched_spellings = spellings.filter(member.isNotNull())
    if fits_broadcast(matched_spellings.drop("line_count")):
        return join_spellings(lines, matched_spellings, "inner")

    derived_member = derive_member(kind).cast(spellings.schema[kind].dataType)
    n_matches = F.count("*").over(Window.partitionBy(*natural_key))
    is_exception = ~member.eqNullSafe(derived_member) | (n_matches > 1)
    flagged = materialize(spellings.withColumn("_exception", is_exception), "spellings")
    # Title-casing is slow, so broadcast the common spellings and derive only the rare ones per row.
    common = (
        flagged.filter("NOT _exception")
        .orderBy(F.desc("line_count"))
        .limit(_COMMON_SPELLINGS)
    )
    common_members = F.broadcast(common.select(*natural_key, member.alias("_own")))
    enriched = lines.dropna(subset=natural_key).join(
        common_members, list(natural_key), "left"
    )
    default_member = F.coalesce("_own", derived_member)
    exceptions = flagged.filter("_exception")
    if exceptions.isEmpty():
        return enriched.withColumn(kind, default_member).drop("_own")
    joined = join_spellings(enriched, materialize(exceptions, "spellings"), "left")
    matched = joined.filter(F.isnull("_exception") | member.isNotNull())
    return matched.withColumn(kind, F.coalesce(member, default_member)).drop(
        "_own", "_exception"
    )


def _resolve_spellings(totals: DataFrame, kind: str, dimension: DataFrame) -> DataFrame:
    """Return each spelling with its ``line_count`` and dimension member (null if unmatched)."""
    natural_key = NATURAL_KEYS[kind]
    grouped = totals.dropna(subset=natural_key).groupBy(*natural_key)
    spellings = grouped.agg(F.sum("line_count").alias("line_count"))
    members = dimension.select(F.struct(f"{kind}_key", *natural_key).alias(kind))
    join_conditions = [standard_name(name) == F.col(kind)[name] for name in natural_key]
    # An inner join would title-case every line just to evaluate its inferred not-null filter.
    return materialize(spellings.join(members, join_conditions, "left"), "spellings")
