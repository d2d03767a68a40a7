"""Connected components of an undirected graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize


def connected_components(
    nodes: DataFrame, edges: DataFrame, node_col: str, **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per connected component and add them to every row of ``nodes``.

    ``edges`` connects nodes ``a`` and ``b``. Uses randomized contraction: each iteration merges
    every node into its lowest-ranked neighbour under a new pseudo-random order. This shrinks any
    graph by a constant fraction, including long chains (Boegeholz, Brand and Todor, "In-database
    connected component analysis").
    """
    edges = _deduplicate_edges(edges)
    merge_history: list[DataFrame] = []
    while not edges.isEmpty():
        merges = materialize(
            _find_merge_targets(edges, seed=len(merge_history)), "merges"
        )
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", merges), "b", merges, edges)
        )
        merge_history.append(merges)

    # Later iterations are smaller, so compose the mappings in reverse before relabelling the nodes.
    labels = None
    for merges in reversed(merge_history):
        labels = (
            merges
            if labels is None
            else materialize(_relabel_nodes(merges, "into", labels), "merges")
        )
    labelled = nodes.withColumn("_label", F.col(node_col))
    if labels is not None:
        labelled = _relabel_nodes(labelled, "_label", labels)

    components = labelled.groupBy("_label").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return lookup(labelled, materialize(components, "components"), ["_label"]).drop(
        "_label"
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def random_rank(name: str) -> Column:
        return F.struct(
            F.xxhash64(name, F.lit(seed)).alias("draw"), F.col(name).alias("node")
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(random_rank("a"), random_rank("b")).alias("first"),
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("into"))


def _relabel_nodes(
    df: DataFrame, column: str, merges: DataFrame, keyed_like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    joined = lookup(df, merges.toDF(column, "_into"), [column], "left", keyed_like)
    return joined.withColumn(column, F.coalesce("_into", column)).select(*df.columns)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(normalized.filter(F.col("a") != F.col("b")).distinct(), "links")
