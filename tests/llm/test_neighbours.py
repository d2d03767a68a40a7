"""Tests for cross-polytope LSH and approximate nearest neighbour search."""

from collections import defaultdict

import numpy as np
import pytest

from tests.llm.samples import create_df, read_table_rows
from tillhouse.llm import queries
from tillhouse.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from tillhouse.llm.neighbours import (
    SearchPlan,
    find_nearest_neighbours,
    plan_search,
    filter_valid_vectors,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows, k):
    def find_top_k(query_id, vector):
        scores = [
            (-sum(a * b for a, b in zip(vector, v)), n)
            for n, v in rows
            if n != query_id
        ]
        return [(vec_id, -score) for score, vec_id in sorted(scores)[:k]]

    return {
        vec_id: find_top_k(vec_id, vector)
        for vec_id, vector in rows
        if vec_id % 20 == 0
    }


def collect_rankings(result_df):
    rankings = defaultdict(list)
    for row in sorted(result_df.collect()):
        rankings[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(rankings[row.query_id])
    return rankings


def recall(rankings, ground_truth):
    hits = [
        n in dict(rankings[query_id])
        for query_id, top_k in ground_truth.items()
        for n, _ in top_k
    ]
    return sum(hits) / len(hits)


def test_fast_transform_matches_hadamard_matrix():
    matrix = [
        [(-1) ** (row & column).bit_count() / 4 for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)), matrix)


@pytest.mark.parametrize("min_cells", [1, 100, 3000])
def test_probes_start_at_query_cell_and_cover_all_cells(min_cells):
    vectors = np.random.default_rng(0).normal(size=(20, 12))
    lsh = CrossPolytopeLSH(12, 3, min_cells, seed=0)
    probes = lsh.probes(vectors, lsh.cells_per_table)
    assert np.array_equal(probes[:, :, 0], lsh.cells(vectors * 1e300))
    assert np.array_equal(probes[:, :, :7], lsh.probes(vectors, 7))
    assert sorted(probes[0].ravel()) == list(range(3 * lsh.cells_per_table))
    assert not (lsh.cells(vectors) == lsh.cells(-vectors)).any()


def test_tiled_search_matches_brute_force_with_duplicate_vectors(large):
    vectors = np.random.default_rng(0).integers(-9, 9, (240, 6)).tolist()
    rows = [(n, vectors[n if n % 3 else 0]) for n in range(240)]
    corpus_df = filter_valid_vectors(create_df(large, rows, EMBEDDINGS_SCHEMA))
    exhaustive_plan = SearchPlan(CrossPolytopeLSH(6, 2, 1, seed=0), 32, 1.0)
    result_df = find_nearest_neighbours(
        corpus_df.filter("id % 20 = 0"), corpus_df, 20, exhaustive_plan, tile_rows=9
    )
    assert collect_rankings(result_df) == brute_force_neighbours(rows, 20)
    result_df = find_nearest_neighbours(
        corpus_df.filter("id % 20 = 0"), corpus_df, 3, exhaustive_plan
    )
    assert collect_rankings(result_df) == brute_force_neighbours(rows, 3)


def test_query_with_too_few_candidates_probes_more_cells(spark):
    rows = list(enumerate(np.random.default_rng(0).integers(1, 9, (25, 16)).tolist()))
    rows[20] = (20, [-1] * 16)
    corpus_df = filter_valid_vectors(create_df(spark, rows, EMBEDDINGS_SCHEMA))
    low_probe_plan = SearchPlan(CrossPolytopeLSH(16, 1, 1, seed=0), 4, 1.0)
    rankings = collect_rankings(
        find_nearest_neighbours(
            corpus_df.filter("id % 20 = 0"), corpus_df, 5, low_probe_plan
        )
    )
    assert len(rankings[0]) == 5 and rankings[20] == brute_force_neighbours(rows, 5)[20]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (-20, [-1, 0, 4]),
        (3, [0, 1e150]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, "NaN"],
        ["Infinity", 1],
        [1, "-Infinity"],
    ]
    rows = [
        *valid_rows,
        *valid_rows[:2],
        (None, [1, 1]),
        *((20 * n, v) for n, v in enumerate(invalid_vectors, 1)),
    ]
    corpus_df = filter_valid_vectors(
        create_df(spark, rows, EMBEDDINGS_SCHEMA, clashing=["id", "vector", "cell"])
    )
    result_df = find_nearest_neighbours(corpus_df.filter("id % 20 = 0"), corpus_df)
    assert collect_rankings(result_df) == brute_force_neighbours(valid_rows, 20)
    assert (
        find_nearest_neighbours(corpus_df.limit(0), corpus_df.limit(0)).collect() == []
    )


def test_clustered_vectors_reach_high_recall_with_few_probes(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(np.repeat(rng.normal(size=(50, 16)), 30, axis=0), 0.15)
    rows = list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1)[:, None]).tolist())
    )
    corpus_df = filter_valid_vectors(create_df(spark, rows, EMBEDDINGS_SCHEMA))
    queries_df = corpus_df.filter("id % 20 = 0")
    plan = plan_search(queries_df, corpus_df, cell_rows=4, sample_queries=25)
    assert plan.n_probes <= 0.01 * plan.hashing.cells_per_table
    rankings = collect_rankings(
        find_nearest_neighbours(queries_df, corpus_df, plan=plan)
    )
    assert recall(rankings, brute_force_neighbours(rows, 20)) >= 0.9


def test_recall_and_exact_scores_on_sample_data(spark, medium_data):
    rows = read_table_rows(medium_data, "embeddings", "vec_id", "embedding")
    rankings = collect_rankings(queries.embedding_neighbours(spark, medium_data))
    assert recall(rankings, brute_force_neighbours(rows, 20)) >= 0.9
    for query_id, scores in brute_force_neighbours(rows, len(rows)).items():
        assert len(rankings[query_id]) == 20
        assert all(
            score == pytest.approx(dict(scores)[n], rel=1e-12)
            for n, score in rankings[query_id]
        )
