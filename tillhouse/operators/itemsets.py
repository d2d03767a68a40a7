"""Frequent itemset mining over group memberships."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize


def frequent_sets(memberships: DataFrame, min_support: int, max_size: int) -> DataFrame:
    """Return itemsets of up to ``max_size`` members that occur in at least ``min_support`` groups.

    Each result row has the itemset's sorted ``members`` and its support ``count``.

    Itemsets grow by one member per pass. A group is represented by the frequent itemsets it
    contains, each with its candidate extensions in ``rest``, and identical rows are merged.
    ``rest`` holds only frequent members, so the threshold bounds it regardless of group size.
    Spark's FP-growth has no itemset size limit and takes exponential time if large groups overlap.
    """
    frequent_items = (
        memberships.groupBy("member").count().filter(F.col("count") >= min_support)
    )
    frequent_items = materialize(frequent_items, "sets")
    levels = [frequent_items.select(F.array("member").alias("members"), "count")]
    candidates = (
        lookup(memberships, frequent_items, ["member"], "left_semi")
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("member")).alias("rest"))
        .select(F.slice("rest", 1, 0).alias("members"), "rest", F.lit(1).alias("count"))
    )
    while len(levels) < max_size:
        candidates = materialize(_extend_itemsets(candidates), "growing-sets")
        extensions = (
            candidates.select("members", F.explode("rest").alias("member"), "count")
            .groupBy("members", "member")
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") >= min_support)
        )
        extensions = materialize(extensions, "sets")
        if extensions.isEmpty():
            break
        levels.append(
            extensions.select(
                F.concat("members", F.array("member")).alias("members"), "count"
            )
        )
        extensions_by_prefix = extensions.groupBy("members").agg(
            F.sort_array(F.collect_list("member")).alias("viable")
        )
        candidates = lookup(candidates, extensions_by_prefix, ["members"]).withColumn(
            "rest", F.array_intersect("viable", "rest")
        )
    return reduce(DataFrame.unionByName, levels)


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend each itemset with each member of ``rest``; later members become the new ``rest``."""
    suffix_size = F.array_size("rest")
    return (
        candidates.select(
            "members", "rest", "count", F.posexplode("rest").alias("index", "member")
        )
        .filter(F.col("index") < suffix_size - 1)
        .groupBy(
            F.concat("members", F.array("member")).alias("members"),
            F.slice("rest", F.col("index") + 2, suffix_size).alias("rest"),
        )
        .agg(F.sum("count").alias("count"))
    )
