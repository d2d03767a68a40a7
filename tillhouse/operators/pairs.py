"""Pairwise co-occurrence counts, such as the number of baskets that contain two given products.

Memberships are distinct rows of ``group`` and ``member``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import number_rows
from tillhouse.sources.scratch import materialize

BLOCK_SIZE = 64
_BITMASK_GROUPS_PER_MEMBER = 4


def count_shared_groups(memberships: DataFrame, min_support: int = 1) -> DataFrame:
    """Return member pairs ``a < b`` whose ``shared`` group count is at least ``min_support``.

    The counts are exact, but most pairs that can't qualify are never generated:

    - Members in too few groups are filtered out.
    - The largest groups (``_giant``) are counted with per-member bitmasks. In these groups a
      member is paired only if it is also in ``min_support - 1`` larger ones, since a qualifying
      pair found only in such groups must share that many above the smallest (prefix filtering).
    - Remaining large groups are split into blocks, which are paired in separate tasks.

    Pairs are partially aggregated in the task that generates them, so only counts are shuffled.
    """
    if min_support > 1:
        frequent = (
            memberships.groupBy("member").count().filter(F.col("count") >= min_support)
        )
        memberships = lookup(
            memberships, materialize(frequent, "members"), ["member"], "left_semi"
        )
    sizes = memberships.groupBy("group").count().filter(F.col("count") > BLOCK_SIZE)
    sizes = materialize(sizes, "large-groups")
    bitmask_groups = (
        _select_bitmask_groups(sizes)
        if min_support > 1 and not sizes.isEmpty()
        else None
    )
    if bitmask_groups is None:
        blocks = _split_into_blocks(
            memberships.withColumn("_giant", F.lit(False)), sizes
        )
        return _count_pairs(blocks).filter(F.col("shared") >= min_support)

    flagged = materialize(
        lookup(memberships, bitmask_groups, ["group"], "left"), "memberships"
    )
    flagged = flagged.withColumn("_giant", F.isnotnull("_bit"))
    member_bits = flagged.filter("_giant")
    rank = F.row_number().over(Window.partitionBy("member").orderBy("_bit"))
    prefixes = (
        member_bits.withColumn("_rank", rank)
        .filter(F.col("_rank") >= min_support)
        .drop("_rank")
    )
    pairs = _count_pairs(
        _split_into_blocks(flagged.filter("NOT _giant").unionByName(prefixes), sizes)
    )
    return _add_bitmask_counts(pairs, member_bits, bitmask_groups.count()).filter(
        F.col("shared") >= min_support
    )


def pair_blocks(blocks: DataFrame, group: Sequence[str]) -> DataFrame:
    """Generate all pairs ``a < b`` in each group, given as ``block_count`` arrays of ``members``.

    ``block`` is the 0-based block index. Each pair of blocks has its own join key.
    """
    block, members = F.col("block"), F.col("members")
    within_block_pairs = (
        blocks.withColumn("a", F.explode(members))
        .select(*group, "a", F.explode(members).alias("b"))
        .filter(F.col("a") < F.col("b"))
    )
    lower_blocks = blocks.filter(block < F.col("block_count") - 1).select(
        *group,
        block.alias("_lower"),
        F.explode(F.sequence(block + 1, F.col("block_count") - 1)).alias("_upper"),
        members.alias("_others"),
    )
    upper_blocks = blocks.filter(block > 0).select(
        *group,
        F.explode(F.sequence(F.lit(0), block - 1)).alias("_lower"),
        block.alias("_upper"),
        members,
    )
    cross_block_pairs = (
        lower_blocks.join(
            upper_blocks.hint("shuffle_merge"), [*group, "_lower", "_upper"]
        )
        .withColumn("a", F.explode("_others"))
        .withColumn("b", F.explode(members))
        .select(*group, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )
    return within_block_pairs.unionByName(cross_block_pairs)


def _select_bitmask_groups(large_group_sizes: DataFrame) -> DataFrame:
    """Select the groups to count with bitmasks and assign each a ``_bit`` index, largest first.

    Each bit adds a small cost per pair and saves more for a larger group, so the number of groups
    selected grows with their size.
    """
    ranked = number_rows(large_group_sizes, [F.desc("count"), "group"], "_by_size")
    selected = ranked.filter(
        F.col("_by_size") <= _BITMASK_GROUPS_PER_MEMBER * F.col("count")
    )
    return selected.select("group", (F.col("_by_size") - 1).alias("_bit"))


def _split_into_blocks(
    memberships: DataFrame, large_group_sizes: DataFrame
) -> DataFrame:
    block_count = F.coalesce(F.ceil(F.col("count") / BLOCK_SIZE), F.lit(1))
    block = F.pmod(F.hash("member"), block_count)
    return (
        lookup(memberships, large_group_sizes, ["group"], "left")
        .groupBy(
            "group", "_giant", block_count.alias("block_count"), block.alias("block")
        )
        .agg(F.collect_list("member").alias("members"))
    )


def _count_pairs(blocks: DataFrame) -> DataFrame:
    pairs = pair_blocks(blocks, ["group", "_giant"])
    return pairs.groupBy("a", "b").agg(F.count_if(~F.col("_giant")).alias("shared"))


def _add_bitmask_counts(
    pairs: DataFrame, member_bits: DataFrame, n_bits: int
) -> DataFrame:
    """Add shared bitmask groups to each pair's count by intersecting masks of 64-bit words."""
    words = member_bits.groupBy("member", F.expr("int(_bit div 64)").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(_bit % 64))")).alias("bits")
    )
    bits_by_word = F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
        "by_word"
    )
    word_indices = F.sequence(F.lit(0), F.lit((n_bits - 1) // 64))
    mask = F.transform(
        word_indices, lambda i: F.coalesce(F.try_element_at("by_word", i), F.lit(0))
    )
    masks = words.groupBy("member").agg(bits_by_word).select("member", mask)
    overlaps = F.zip_with(
        "_mask_a", "_mask_b", lambda a, b: F.bit_count(a.bitwiseAND(b))
    )
    shared = F.coalesce(
        F.aggregate(overlaps, F.col("shared"), lambda acc, x: acc + x), "shared"
    )
    return (
        pairs.join(masks.toDF("a", "_mask_a"), "a", "left")
        .join(masks.toDF("b", "_mask_b"), "b", "left")
        .select("a", "b", shared.alias("shared"))
    )
