"""Score texts with prediction by partial matching (PPM), using a trie trained on a corpus.

A byte is predicted from the longest context seen in training. If it never followed that context,
an escape is coded and the model backs off to the next shorter context, excluding the bytes that the
longer one would have predicted (Cleary and Witten's exclusion). Escapes are estimated by Howard's
method D: in a context seen n times, a byte seen c times has probability (2c - 1) / 2n, and the
escape gets the remaining mass.

The trie is a table with one row per node, so it scales with the corpus. A node's key encodes its
path: a leading 1 bit followed by its bytes. Dropping the last byte gives its context, and dropping
the first gives the suffix node that an escape backs off to.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import collect_top_rows, add_lookup_sums, sanitize_text
from tillhouse.llm.ragged import (
    CHUNK_BYTES,
    group_into_lists,
    flatten_bytes,
    sizes_to_offsets,
    chunk_texts,
)
from tillhouse.llm.tasks import Columns, aggregate_counts, per_text
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

# This byte never occurs in UTF-8. It pads the context before a text and is the end-of-text symbol.
BOUNDARY = 0xFF

_ROOT_NODE = 1
_N_SYMBOLS = 256
_MAX_ORDER = 6


@dataclass(frozen=True)
class Trie:
    """A PPM model. ``nodes`` has the columns ``node``, ``count``, ``log_p`` and ``log_escape``.

    ``log_p`` is the log10 probability of the node's last byte given the preceding ones.
    ``log_escape`` is the node's log10 backoff weight as a context: the escape probability,
    renormalized for the excluded bytes.
    """

    nodes: DataFrame
    order: int
    fold_case: bool


def train_trie(
    docs: DataFrame, order: int = 4, *, fold_case: bool = False, text_col: str = "text"
) -> Trie:
    """Train a PPM trie by counting every byte in its contexts of 0 to ``order`` preceding bytes.

    ``fold_case`` lowercases ASCII letters, both in training and in scoring.

    The trie is not pruned. A null text is treated as empty and contributes only an end-of-text
    symbol. Duplicate rows are counted each time. Empty input gives a uniform model over all bytes.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order lies between 0 and {_MAX_ORDER}")
    texts = docs.select(sanitize_text(text_col).alias("text"))
    count_fn = functools.partial(_count_paths, order=order, fold_case=fold_case)
    leaves = aggregate_counts(texts, count_fn, "node long")
    counts = (
        leaves.select(
            F.explode(_suffix_nodes(F.col("node"), order)).alias("node"), "count"
        )
        .groupBy("node")
        .agg(F.sum("count").alias("count"))
        .withColumn("context", F.shiftright("node", 8))
        .withColumn("weight", 2 * F.col("count") - 1)
        .withColumn("mass", 2 * F.sum("count").over(Window.partitionBy("context")))
    )
    counts = materialize(counts, "counts")
    symbol_probs = counts.select(
        "node", "count", F.expr("log10(weight / mass)").alias("log_p")
    )
    nodes = symbol_probs.join(
        _compute_escape_probabilities(counts, order), "node", "full"
    )
    return Trie(materialize(nodes, "trie"), order, fold_case)


def score_texts(
    docs: DataFrame,
    trie: Trie,
    *,
    max_broadcast: int = 2**19,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``score`` and ``bits_per_byte`` for each input row.

    The score is the log10 probability of the whole text and its end-of-text symbol, which also
    counts as a byte in ``bits_per_byte``. The ``max_broadcast`` most frequent leaves of the trie
    are broadcast, so most bytes are scored map-side. The remaining bytes are joined to the full
    trie, so this limit does not affect the scores.

    A null text is treated as empty. Null and duplicate ids are passed through unchanged. Empty
    input gives an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    order = trie.order
    fold_case = trie.fold_case
    leaves = trie.nodes.where(F.col("node") >= _ROOT_NODE << 8 * (order + 1))
    top_leaves = collect_top_rows(
        leaves.select("node", "count", "log_p"), "count", max_broadcast
    )
    leaves_bc = spark.sparkContext.broadcast(
        (
            pd.Index(top_leaves["node"].to_numpy()),
            np.append(top_leaves["log_p"].to_numpy(), 0.0),
        )
    )
    score_udf = per_text(
        spark,
        lambda texts: _score_common_paths(
            texts, _iter_paths(texts, order, fold_case), *leaves_bc.value
        ),
        "n_bytes long, score double, rare array<long>",
    )
    with_scores = docs.select(
        F.col(id_col).alias("doc_id"),
        score_udf(sanitize_text(text_col)).alias("priced"),
    )
    partial_scores = with_scores.select(
        "doc_id", "priced.*", F.monotonically_increasing_id().alias("row")
    )
    partial_scores = materialize(partial_scores, "priced")

    rare_paths = partial_scores.select(F.explode("rare").alias("path")).distinct()
    scored = add_lookup_sums(
        partial_scores,
        "row",
        "rare",
        materialize(_score_paths(rare_paths, trie), "walked"),
        "path",
    )
    bits = -F.col("score") / math.log10(2)
    return scored.withColumn("bits_per_byte", bits / (F.col("n_bytes") + 1))


def _compute_escape_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Compute each context's log10 escape probability, renormalized for exclusion.

    The escape probability is divided by the mass left in the shorter context after exclusion. Any
    byte that followed a context also followed the shorter one, so excluding the bytes of the
    escaped context excludes those of all longer ones too. Below the root, every byte has weight 1.
    """
    suffix_counts = counts.select(
        F.col("node").alias("shorter"),
        F.col("weight").alias("excluded"),
        F.col("mass").alias("of"),
    )
    node = F.col("node")
    cases = (
        F.when(node >= _ROOT_NODE << 8 * (n + 1), _last(node, n))
        for n in range(order, 0, -1)
    )
    # A single-byte node has no suffix node, so give it a negative join key that matches nothing.
    suffix = F.coalesce(*cases, -node)
    joined = counts.withColumn("shorter", suffix).join(suffix_counts, "shorter", "left")
    joined = joined.fillna({"excluded": 1, "of": _N_SYMBOLS})
    escape_prob = F.count("*") / F.max("mass")
    remaining_mass = (F.max("of") - F.sum("excluded")) / F.max("of")
    contexts = joined.groupBy(F.col("context").alias("node"))
    return contexts.agg(F.log10(escape_prob / remaining_mass).alias("log_escape"))


def _score_paths(paths: DataFrame, trie: Trie) -> DataFrame:
    """Compute the ``score`` of each path's last byte, backing off until a context predicts it."""
    leaves = trie.nodes.select(
        F.col("node").alias("path"), F.col("log_p").alias("score")
    )
    leaf_scores = materialize(paths.join(leaves, "path", "left"), "paths")
    suffixes = leaf_scores.where(F.isnull("score")).select(
        "path",
        F.posexplode(_suffix_nodes(F.col("path"), trie.order)).alias("order", "symbol"),
    )
    keys = suffixes.withColumn(
        "node", F.explode(F.array("symbol", F.shiftright("symbol", 8)))
    )
    is_symbol = F.col("node") == F.col("symbol")
    step_score = F.when(is_symbol, F.col("log_p")).otherwise(F.col("log_escape"))
    matched = lookup(keys, trie.nodes, ["node"]).where(step_score.isNotNull())
    steps = F.collect_list(
        F.struct("order", is_symbol.alias("hit"), step_score.alias("cost"))
    )
    steps = matched.groupBy("path").agg(F.sort_array(steps).alias("steps"))

    # Fold from the shortest context to the longest: escapes accumulate, and a hit resets the score.
    uniform_log_p = F.lit(-math.log10(_N_SYMBOLS))
    backoff_score = F.aggregate(
        "steps",
        uniform_log_p,
        lambda acc, step: step.cost + F.when(step.hit, 0.0).otherwise(acc),
    )
    score = F.coalesce("score", backoff_score, uniform_log_p)
    return leaf_scores.join(steps, "path", "left").select("path", score.alias("score"))


def _last(node: Column, n_bytes: int) -> Column:
    leading_bit = _ROOT_NODE << 8 * n_bytes
    return node.bitwiseAND(F.lit(leading_bit - 1).cast("long")) + leading_bit


def _suffix_nodes(leaf: Column, order: int) -> Column:
    """Return the nodes for a leaf's last byte in contexts of 0 to ``order`` bytes."""
    return F.array(*(_last(leaf, n_bytes) for n_bytes in range(1, order + 2)))


def _iter_paths(texts: pa.Array, order: int, fold_case: bool) -> Iterator[np.ndarray]:
    """Yield the leaf key of every byte and end-of-text symbol, in order and in bounded chunks."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts) if fold_case else texts)
    # Pad each text with boundary bytes. The first one after a text is its end-of-text symbol.
    padded = np.insert(data, np.repeat(offsets, order + 1), BOUNDARY)
    is_coded = padded != BOUNDARY
    is_coded[offsets[1:] + (order + 1) * np.arange(1, len(offsets))] = True
    for start in range(order, len(padded), CHUNK_BYTES):
        end = min(start + CHUNK_BYTES, len(padded))
        paths = np.zeros((end - start, 8), np.uint8)
        for lag in range(order + 1):
            paths[:, lag] = padded[start - lag : end - lag]
        paths[:, order + 1] = _ROOT_NODE
        yield paths.view("<i8").ravel()[is_coded[start:end]]


def _count_paths(
    batch: pa.RecordBatch, order: int, fold_case: bool
) -> Iterator[Columns]:
    for span in chunk_texts(batch["text"]):
        for paths in _iter_paths(batch["text"][span], order, fold_case):
            yield dict(zip(("node", "count"), np.unique(paths, return_counts=True)))


def _score_common_paths(
    texts: pa.Array,
    path_chunks: Iterator[np.ndarray],
    common_paths: pd.Index,
    log_p: np.ndarray,
) -> Columns:
    """Sum the log probabilities of each text's common paths, and list its rare paths.

    ``log_p`` must end with a 0, which rare paths select through index -1.
    """
    n_bytes = pc.binary_length(texts).to_numpy()
    offsets = sizes_to_offsets(n_bytes + 1)
    n_processed = 0
    scores = np.zeros(len(texts))
    rare_paths = []
    rare_text_idx = []
    for paths in path_chunks:
        sizes = np.diff(np.clip(offsets - n_processed, 0, len(paths)))
        text_idx = np.repeat(np.arange(len(texts)), sizes)
        path_idx = common_paths.get_indexer(paths)
        scores += np.bincount(text_idx, log_p[path_idx], len(texts))
        rare_paths.append(paths[path_idx < 0])
        rare_text_idx.append(text_idx[path_idx < 0])
        n_processed += len(paths)
    rare_lists = group_into_lists(
        np.concatenate(rare_paths), np.concatenate(rare_text_idx), len(texts)
    )
    return {"n_bytes": n_bytes, "score": scores, "rare": rare_lists}
