"""Tests comparing pair counts, itemsets, connected components and PageRank with brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import bag, run_sql
from tests.tables import create_df, line
from tillhouse.analytics.baskets import product_centrality
from tillhouse.analytics.clusters import cluster_product_names, product_name_clusters
from tillhouse.definitions import with_shared_subqueries
from tillhouse.operators import pairs
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import frequent_sets
from tillhouse.operators.pagerank import shared_group_pagerank
from tillhouse.operators.pairs import count_shared_groups


def random_groups(n_members: int, sizes: list[int]) -> list[list[int]]:
    rng = random.Random(len(sizes))
    return [sorted(rng.sample(range(n_members), size)) for size in sizes]


def memberships(spark, groups):
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    return spark.createDataFrame(rows, "group int, member bigint")


def count_subsets(groups, size: int) -> Counter:
    return Counter(subset for group in groups for subset in combinations(group, size))


def components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def reference_pagerank(groups) -> dict:
    """Return each member's degree and PageRank score, solving the linear system directly."""
    members = sorted({member for group in groups for member in group})
    count = len(members)
    index = {member: n for n, member in enumerate(members)}
    weights = np.zeros((count, count))
    for (a, b), shared_count in count_subsets(groups, 2).items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = shared_count
    transitions = np.where(
        weights.sum(0) > 0, weights / np.maximum(weights.sum(0), 1), 1 / count
    )
    scores = np.linalg.solve(
        np.eye(count) - 0.85 * transitions, np.full(count, 0.15 / count)
    )
    degrees = np.count_nonzero(weights, axis=0)
    return {
        member: (degrees[n], pytest.approx(scores[n], rel=1e-7))
        for member, n in index.items()
    }


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    prefix_len = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return b[prefix_len + 1 :] in (a[prefix_len:], a[prefix_len + 1 :])


def reference_name_clusters(names: list[str]) -> list[tuple]:
    counts = Counter(name.lower() for name in names)
    edges = [pair for pair in combinations(counts, 2) if one_edit_apart(*pair)]
    return [
        (
            name,
            counts[name],
            min(cluster, key=lambda other: (-counts[other], other)),
            len(cluster),
        )
        for name, cluster in components(counts, edges).items()
    ]


def test_many_large_groups_are_counted_exactly_without_full_pair_expansion(
    spark, monkeypatch
):
    groups, captured_dfs, pair_blocks = (
        random_groups(5000, [100] * 200),
        [],
        pairs.pair_blocks,
    )
    groups += [group[:3] for group in groups] * 3

    def pair_blocks_spy(*args):
        captured_dfs.append(pair_blocks(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(pairs, "pair_blocks", pair_blocks_spy)
    expected = [
        (*pair, count) for pair, count in count_subsets(groups, 2).items() if count >= 4
    ]
    assert bag(count_shared_groups(memberships(spark, groups), 4)) == bag(expected)
    assert captured_dfs[0].count() < count_subsets(groups, 2).total() / 3


@pytest.mark.parametrize("at_least", [1, 3, 5])
def test_pair_counts_with_skewed_group_sizes(large, at_least):
    groups = random_groups(200, [200, 190, 150, 130, 70, 65, 64, *[1, 2, 5, 12] * 30])
    groups += [groups[-1]] * 4
    expected = [
        (*pair, n) for pair, n in count_subsets(groups, 2).items() if n >= at_least
    ]
    assert bag(count_shared_groups(memberships(large, groups), at_least)) == bag(
        expected
    )


def test_pair_counts_when_large_groups_exceed_bitmask_width(spark):
    groups = random_groups(400, [70] * 90)
    expected = [(*pair, n) for pair, n in count_subsets(groups, 2).items() if n >= 6]
    assert bag(count_shared_groups(memberships(spark, groups), 6)) == bag(expected)


def test_prunes_large_groups_without_qualifying_pairs(spark):
    # Expanding these groups into pairs would yield billions of rows. Only 0 and 1 share three groups.
    member_id = F.col("id").cast("int")
    groups = F.array(member_id % 7, 10 + member_id % 5, 20 + member_id)
    df = spark.range(2, 200_000).select(
        F.explode(groups).alias("group"), member_id.alias("member")
    )
    actual = count_shared_groups(df.union(memberships(spark, [[0, 1]] * 3)), 3)
    assert bag(actual) == bag([(0, 1, 3)])


def test_frequent_itemsets_respect_max_size(any_size):
    groups = random_groups(14, [14, 13, *[1, 3, 5, 7] * 15])
    expected = {
        subset: count
        for size in range(1, 5)
        for subset, count in count_subsets(groups, size).items()
        if count >= 4
    }
    actual = frequent_sets(memberships(any_size, groups), 4, 4).collect()
    assert bag((tuple(members), count) for members, count in actual) == bag(
        expected.items()
    )


def test_connected_components_of_long_paths_stars_and_isolated_nodes(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(200, n) for n in range(200, 260)]
        + [(1, 0)]
    )
    actual = connected_components(
        spark.range(270),
        spark.createDataFrame(edges, "a bigint, b bigint"),
        "id",
        first=F.min("id"),
        size=F.count("*"),
    )
    expected = components(range(270), edges)
    assert bag(actual) == bag(
        (node, min(nodes), len(nodes)) for node, nodes in expected.items()
    )


@pytest.mark.parametrize("crowd_size", [4, 256])
def test_pagerank_matches_reference_with_and_without_group_expansion(spark, crowd_size):
    groups = [*random_groups(80, [70, 30, 9, *[1, 2, 3, 6] * 25]), [100], [101, 102]]
    ranks = shared_group_pagerank(
        memberships(spark, groups), crowd_size=crowd_size
    ).collect()
    assert {
        row.member: (row.neighbour_count, row.score) for row in ranks
    } == reference_pagerank(groups)


def test_pagerank_converges_on_star_graph_prone_to_oscillation(large):
    groups = [[0, leaf] for leaf in range(1, 20)]
    ranks = shared_group_pagerank(memberships(large, groups)).collect()
    assert {
        row.member: (row.neighbour_count, row.score) for row in ranks
    } == reference_pagerank(groups)


def test_product_centrality(spark, sample_data):
    query = "SELECT list(product ORDER BY product) FROM baskets GROUP BY transaction_id"
    _, baskets = run_sql(sample_data, with_shared_subqueries(query))
    actual = {
        name: tuple(rest)
        for name, *rest in product_centrality(spark, sample_data).collect()
    }
    assert actual == reference_pagerank([basket for (basket,) in baskets])


def test_clusters_names_one_edit_apart_at_any_position(spark):
    # Synthetic names with typos at and around the boundaries where long names are split.
    rng = random.Random(0)
    names = [
        "",
        "a",
        "A",
        "🍵",
        "🍵茶",
        "ab",
        "ba",
        "abcd",
        "abdc",
        "tea",
        "tea",
        "sea",
        "seal",
    ]
    for position in (0, 1, 62, 63, 64, 65, 127, 128, 191, 192):
        for inserted, n_deleted in (("X", 0), ("X", 1), ("", 1), ("XY", 1)):
            name = "".join(rng.choices("abé", k=192))
            names += [name, name[:position] + inserted + name[position + n_deleted :]]
    line_items = [line(product_name=name) for name in (*names, None)]
    actual = cluster_product_names(create_df(spark, "grocery_transactions", line_items))
    assert bag(actual) == bag(reference_name_clusters(names))


def test_product_name_clusters(spark, sample_data):
    _, rows = run_sql(sample_data, "SELECT product_name FROM raw_grocery_transactions")
    expected = reference_name_clusters([name for (name,) in rows if name is not None])
    assert bag(product_name_clusters(spark, sample_data)) == bag(expected)
