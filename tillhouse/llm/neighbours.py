"""Approximate nearest neighbours by inner product: cross-polytope LSH with exact reranking."""

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.cross_polytope import CrossPolytopeLSH
from tillhouse.llm.ragged import group_into_lists
from tillhouse.llm.tasks import Columns, arrow_schema, to_record_batch, map_batches
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_MAX_BATCH_ELEMENTS = 2**21
_EXPANSION_FACTOR = 8


@dataclass(frozen=True)
class SearchPlan:
    """The LSH tables, the number of probes per table, and the recall measured on a sample."""

    hashing: CrossPolytopeLSH
    n_probes: int
    sample_recall: float


def filter_valid_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return the ``id`` and ``vector`` of the rows that are valid for a search.

    Drops rows with a null id, a null or zero vector, or a null or non-finite vector component.
    """
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    min_value = F.array_min("vector")
    max_value = F.array_max("vector")
    has_no_nulls = F.size(F.array_compact("vector")) == F.size("vector")
    is_finite = (min_value > -math.inf) & (max_value < math.inf)
    is_nonzero = (min_value < 0) | (max_value > 0)
    return vectors.filter(
        F.col("id").isNotNull() & is_finite & is_nonzero & has_no_nulls
    )


def plan_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    *,
    target_recall: float = 0.96,
    n_tables: int = 8,
    cell_rows: int = 512,
    sample_queries: int = 200,
    seed: int = 0,
) -> SearchPlan:
    """Size the LSH tables and find the smallest probe count that reaches ``target_recall``.

    Both DataFrames must come from :func:`filter_valid_vectors`. Tables are sized for ``cell_rows``
    rows per cell. Recall is measured against an exact search of the whole corpus for
    ``sample_queries`` queries, sampled by a hash of their id and vector. Only those queries and
    their neighbours are collected to the driver.
    """
    n_rows, dimensions = corpus.agg(F.count("*"), F.max(F.size("vector"))).first()
    dimensions = max(
        dimensions or 1, queries.agg(F.max(F.size("vector"))).first()[0] or 1
    )
    lsh = CrossPolytopeLSH(dimensions, n_tables, math.ceil(n_rows / cell_rows), seed)
    sample = queries.orderBy(F.xxhash64("id", "vector")).limit(sample_queries).toArrow()
    exact = _find_exact_neighbours(sample, corpus, k, lsh.width)
    if not len(exact):
        return SearchPlan(lsh, lsh.cells_per_table, 1.0)

    query_matrix = _to_matrix(sample["vector"], lsh.width)
    query_idx = pc.index_in(exact["query_id"], sample["id"]).to_numpy()
    target_cells = lsh.cells(_to_matrix(exact["vector"], lsh.width))
    depth = 2 * lsh.width
    while True:
        probes_needed = np.full(len(exact), np.inf)
        for i, vector in enumerate(query_matrix):
            hits = (
                lsh.probes(vector[None], depth)[0]
                == target_cells[query_idx == i][:, :, None]
            )
            probe_ranks = np.where(hits, np.arange(1, hits.shape[2] + 1), np.inf)
            probes_needed[query_idx == i] = probe_ranks.min(axis=(1, 2), initial=np.inf)
        n_probes = np.quantile(probes_needed, target_recall, method="inverted_cdf")
        if np.isfinite(n_probes):
            return SearchPlan(
                lsh, int(n_probes), float(np.mean(probes_needed <= n_probes))
            )
        depth *= 4


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    plan: SearchPlan | None = None,
    *,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return each query's top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both DataFrames must come from :func:`filter_valid_vectors`. Each corpus row is indexed in one
    cell per table and compared with the queries that probe that cell. The score is the exact inner
    product of the original vectors in double precision, and ties go to the smaller id. Oversized
    cells are split into tiles of about ``tile_rows`` rows and queries; all tiles are searched, so
    no candidate is lost. Duplicate vectors are limited to their ``k + 1`` smallest ids, as no
    others can reach the top ``k``. A query with fewer than ``k`` results is retried with more
    probes until it has ``k`` or has probed every cell.

    A query never matches its own id. Shorter vectors are zero-padded. Duplicate rows count once;
    different vectors with the same id are separate candidates, but share one ranking as queries.
    The result is empty if either input is empty.
    """
    plan = plan or plan_search(queries, corpus, k)
    lsh, n_probes = plan.hashing, plan.n_probes
    corpus_cells = _assign_cells(
        _limit_duplicate_vectors(corpus, k), lsh.cells, lsh.width, 1
    )
    results = []
    while True:
        ranked = _rank_pairs(
            _probe_cells(queries, corpus_cells, lsh, n_probes, k, tile_rows), k
        )
        if n_probes >= lsh.cells_per_table:
            break
        ranked = materialize(ranked, "neighbours")
        completed_ids = ranked.filter(F.col("rank") == k).select("query_id")
        queries = materialize(
            queries.join(completed_ids.toDF("id"), "id", "left_anti"), "queries"
        )
        if queries.isEmpty():
            break
        results.append(ranked.join(completed_ids, "query_id", "left_semi"))
        n_probes = min(_EXPANSION_FACTOR * n_probes, lsh.cells_per_table)
    return functools.reduce(lambda acc, df: acc.union(df), results, ranked)


def _probe_cells(
    queries: DataFrame,
    corpus_cells: DataFrame,
    lsh: CrossPolytopeLSH,
    n_probes: int,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` candidates from every tile of the cells it probes."""
    query_cells = _assign_cells(
        queries, lambda matrix: lsh.probes(matrix, n_probes), lsh.width, n_probes
    )

    def count_splits(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_rows).alias(f"n_{axis}")
        )

    oversized = count_splits(corpus_cells, "rows").join(
        count_splits(query_cells, "columns"), "cell"
    )
    oversized = materialize(oversized.filter("n_rows * n_columns > 1"), "crowded")

    def assign_tiles(df: DataFrame, salt_axis: str, explode_axis: str) -> DataFrame:
        with_splits = lookup(df, oversized, ["cell"], "left").fillna(
            1, ["n_rows", "n_columns"]
        )
        return (
            with_splits.withColumn(
                salt_axis, F.pmod(F.xxhash64("id"), F.col(f"n_{salt_axis}"))
            )
            .withColumn(
                explode_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"n_{explode_axis}") - 1)),
            )
            .select("cell", "rows", "columns", "id", "vector")
        )

    schema = arrow_schema(_PAIRS_SCHEMA)

    def rerank(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(
                _top_k_pairs(tile_queries, candidates, k, lsh.width), schema
            )
        )

    tile_key = ["cell", "rows", "columns"]
    tiles = assign_tiles(query_cells, "columns", "rows").groupBy(*tile_key)
    tiles = tiles.cogroup(
        assign_tiles(corpus_cells, "rows", "columns").groupBy(*tile_key)
    )
    return tiles.applyInArrow(rerank, _PAIRS_SCHEMA)


def _limit_duplicate_vectors(corpus: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per vector: duplicates always tie, and one may be the query.

    Each task applies the limit locally before the shuffle.
    """
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    return corpus.select("id", "vector", rank.alias("place")).filter(
        F.col("place") <= k + 1
    )


def _assign_cells(
    vectors: DataFrame,
    hash_fn: Callable[[np.ndarray], np.ndarray],
    width: int,
    n_probes: int,
) -> DataFrame:
    """Return one row per vector and cell.

    Each vector is hashed and materialized once with its list of cells, which is then exploded.
    """
    chunk_size = max(1, _MAX_BATCH_ELEMENTS // (2 * width * n_probes))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            b.slice(i, chunk_size)
            for b in batches
            for i in range(0, len(b), chunk_size)
        ):
            cells = hash_fn(_to_matrix(chunk["vector"], width)).reshape(len(chunk), -1)
            cell_lists = group_into_lists(
                cells.ravel(), np.arange(cells.size) // cells.shape[1], len(chunk)
            )
            yield {"id": chunk["id"], "vector": chunk["vector"], "cells": cell_lists}

    schema = f"id long, vector {dict(vectors.dtypes)['vector']}, cells array<long>"
    deduplicated = vectors.select("id", "vector").distinct()
    with_cells = materialize(map_batches(deduplicated, hash_batches, schema), "cells")
    return with_cells.select("id", "vector", F.explode("cells").alias("cell"))


def _find_exact_neighbours(
    sample: pa.Table, corpus: DataFrame, k: int, width: int
) -> pa.Table:
    """Return the ``query_id`` and ``vector`` of each sampled query's neighbours, by brute force."""
    sample_bc = corpus.sparkSession.sparkContext.broadcast(sample)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _top_k_pairs(sample_bc.value, pa.table(batch), k, width)
            for batch in batches
        )

    top_k = _rank_pairs(
        map_batches(corpus, score_batches, _PAIRS_SCHEMA), k
    ).withColumnRenamed("vec_id", "id")
    neighbours = corpus.join(F.broadcast(top_k), "id").groupBy("query_id", "id")
    return neighbours.agg(F.max("vector").alias("vector")).toArrow()


def _top_k_pairs(
    queries: pa.Table, candidates: pa.Table, k: int, width: int
) -> Columns:
    """Return the ``k`` highest-scoring candidates for each query."""
    if not len(queries) or not len(candidates):
        return dict.fromkeys(("query_id", "vec_id", "score"), [])
    candidates = candidates.sort_by("id")
    query_ids = queries["id"].to_numpy()
    vec_ids = candidates["id"].to_numpy()
    # Unlike matmul, einsum sums in a fixed order, so a pair gets the same score in every tile.
    scores = np.einsum(
        "qd,rd->qr",
        *(_to_matrix(table["vector"], width) for table in (queries, candidates)),
    )
    selected = (query_ids[:, None] != vec_ids) & ~np.isnan(scores)
    if len(vec_ids) > k:
        cutoff = np.partition(np.where(selected, scores, -np.inf), -k, axis=1)[:, [-k]]
        selected &= scores >= cutoff
        tied = np.flatnonzero(selected.sum(axis=1) > k)
        at_cutoff = selected[tied] & (scores[tied] == cutoff[tied])
        free_slots = k - (selected[tied] & ~at_cutoff).sum(axis=1, keepdims=True)
        selected[tied] &= ~at_cutoff | (at_cutoff.cumsum(axis=1) <= free_slots)
    query_idx, vec_idx = np.nonzero(selected)
    return {
        "query_id": query_ids[query_idx],
        "vec_id": vec_ids[vec_idx],
        "score": scores[query_idx, vec_idx],
    }


def _rank_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k``. Pairs found in several tables tie and are deduplicated."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
