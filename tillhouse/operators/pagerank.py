"""Weighted PageRank on the co-occurrence graph of members that share groups."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.operators.pairs import count_shared_groups
from tillhouse.sources.scratch import materialize

LARGE_GROUP_SIZE = 256


def shared_group_pagerank(
    memberships: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    crowd_size: int = LARGE_GROUP_SIZE,
) -> DataFrame:
    """Return ``neighbour_count`` and the weighted PageRank ``score`` for each integer ``member``.

    An edge's weight is the number of groups its two members share. Groups larger than
    ``crowd_size`` are never expanded into edges. Each acts as a hub that sums its members'
    contributions and distributes the total back to them, giving the same result at linear cost.

    The total absolute error across all scores is at most ``tolerance``.
    """
    hub_sizes = memberships.groupBy("group").count().filter(F.col("count") > crowd_size)
    with_sizes = lookup(
        memberships, materialize(hub_sizes, "crowds"), ["group"], "left"
    )
    hub_members = materialize(
        with_sizes.filter(F.col("count").isNotNull()), "crowd-members"
    )
    pairs = count_shared_groups(
        with_sizes.filter(F.col("count").isNull()).drop("count")
    )
    directions = F.array(
        F.struct(F.col("a").alias("member"), F.col("b").alias("target")),
        F.struct(F.col("b").alias("member"), F.col("a").alias("target")),
    )
    links = materialize(
        pairs.select(F.inline(directions), F.col("shared").alias("weight")), "links"
    )

    nodes = (
        memberships.select("member", F.lit(0).alias("weight"))
        .unionByName(links.drop("target"))
        .unionByName(hub_members.select("member", (F.col("count") - 1).alias("weight")))
        .groupBy("member")
        .agg(F.sum("weight").alias("strength"))
    )
    nodes = materialize(nodes, "nodes")
    hub_members = None if hub_members.isEmpty() else hub_members

    # Isolated nodes all have the same score, which has a closed form. It is also the base score
    # that every node receives in addition to its neighbours' contributions.
    is_linked = F.col("strength") > 0
    n_nodes, n_linked = nodes.agg(F.count("*"), F.count_if(is_linked)).first()
    base_score = (
        (1 - damping) / (n_nodes - damping * (n_nodes - n_linked)) if n_nodes else 0.0
    )
    scores = nodes.filter(~is_linked).select("member", F.lit(base_score).alias("score"))
    if n_linked:
        propagate = partial(_propagate_scores, links, hub_members)
        scores = scores.union(
            _solve_conjugate_gradient(
                nodes.filter(is_linked), propagate, base_score, damping, tolerance
            )
        )
    return _count_neighbours(nodes, links, hub_members).join(scores, "member")


def _propagate_scores(
    links: DataFrame, crowds: DataFrame | None, shares: DataFrame
) -> DataFrame:
    """Compute ``received`` for each member: the edge-weighted sum of its neighbours' ``share``."""
    share = F.col("share")
    contribs = links.join(shares, "member").select("target", share * F.col("weight"))
    if crowds is not None:
        hub_shares = crowds.join(shares, "member")
        hub_totals = hub_shares.groupBy("group").agg(F.sum(share).alias("pool"))
        contribs = contribs.union(
            hub_shares.join(hub_totals, "group").select("member", F.col("pool") - share)
        )
    return (
        contribs.toDF("member", "flow")
        .groupBy("member")
        .agg(F.sum("flow").alias("received"))
    )


def _solve_conjugate_gradient(
    nodes: DataFrame,
    propagate: Callable[[DataFrame], DataFrame],
    base_score: float,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Solve ``score - damping * received = base_score`` with the conjugate gradient method.

    The graph is undirected, so the system is symmetric once nodes are scaled by the inverse of
    their weighted degree (``strength``). It converges in a few dozen iterations at worst, versus
    well over a hundred for power iteration. With the Chronopoulos-Gear variant, each iteration is
    a single write that also collects the required sums as observed metrics.
    """
    residual = F.col("residual")
    matvec = F.col("effect")
    share = residual / F.col("strength")
    sum_terms = {
        "size": share * residual,
        "curvature": share * matvec,
        "left": F.abs(residual),
    }
    zeros = dict.fromkeys(("score", "direction", "direction_effect"), F.lit(0.0))
    state = nodes.withColumns({"residual": F.lit(base_score), **zeros})
    norm_sq, alpha = math.inf, 1.0
    while True:
        observation = Observation()
        state = (
            state.join(
                propagate(state.select("member", share.alias("share"))), "member"
            )
            .withColumn("effect", residual - damping * F.col("received"))
            .drop("received")
            .observe(
                observation,
                *(F.sum(term).alias(name) for name, term in sum_terms.items()),
            )
        )
        state = materialize(state, "scores")
        metrics = observation.get
        if metrics["left"] <= tolerance * (1 - damping):
            return state.select("member", "score")
        beta = metrics["size"] / norm_sq
        norm_sq = metrics["size"]
        alpha = norm_sq / (metrics["curvature"] - beta * norm_sq / alpha)
        direction = residual + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_effect")
        state = state.withColumns(
            {
                "score": F.col("score") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
                "direction": direction,
                "direction_effect": direction_matvec,
            }
        )


def _count_neighbours(
    nodes: DataFrame, links: DataFrame, crowds: DataFrame | None
) -> DataFrame:
    """Count each member's distinct neighbours across its hubs and its explicit edges."""
    counts = nodes.select("member", F.lit(0).alias("neighbours"))
    if crowds is not None:
        signatures, bitsets = _build_neighbour_bitsets(crowds)
        hub_degrees = bitsets.groupBy("circle").agg(
            (F.sum(F.bit_count("bits")) - 1).alias("others")
        )
        counts = counts.union(
            signatures.join(hub_degrees, "circle").select("member", "others")
        )
        links = (
            links.select("member", *_word_and_bit("target"))
            .join(signatures, "member", "left")
            .join(bitsets, ["circle", "word"], "left")
            .filter(F.coalesce("bits", F.lit(0)).bitwiseAND(F.col("bit")) == 0)
        )
    counts = counts.union(links.select("member", F.lit(1)))
    return counts.groupBy("member").agg(F.sum("neighbours").alias("neighbour_count"))


def _build_neighbour_bitsets(crowds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each member's hub signature, and a bitset of the members in each signature's hubs.

    The signature (``circle``) is a 128-bit hash of the member's set of hubs. Bitsets hold 64
    members per row and are computed once per signature, which avoids pairing all members of a hub.
    """
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(half), "group")).alias(half)
        for half in ("high", "low")
    )
    signatures = crowds.groupBy("member").agg(F.struct(*hashes).alias("circle"))
    hub_bitsets = (
        crowds.select("group", *_word_and_bit("member"))
        .groupBy("group", "word")
        .agg(F.bit_or("bit").alias("bits"))
    )
    # The join fans out, so fix the partition count rather than let Spark size it by the small input.
    n_partitions = int(crowds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    signature_hubs = (
        crowds.join(signatures, "member").select("circle", "group").distinct()
    )
    bitsets = (
        lookup(
            signature_hubs.repartition(n_partitions, "circle"),
            hub_bitsets,
            ["group"],
            keyed_like=crowds,
        )
        .groupBy("circle", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    return signatures, materialize(bitsets, "reach")


def _word_and_bit(member_col: str) -> tuple[Column, Column]:
    word = F.shiftright(member_col, 6).alias("word")
    return word, F.expr(f"shiftleft(1L, int({member_col} & 63))").alias("bit")
