"""Fuzzy matching of strings at edit distance one, without pairwise comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_CHUNK_SIZE = 64


def find_one_edit_edges(df: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Return edges ``a``, ``b`` between nodes whose distinct strings are one edit apart.

    Not every such pair is returned, but enough to give the same connected components.

    Each string is split at every position, deleting zero or one character. Strings with the same
    prefix and suffix are all within one edit of each other, so linking each to the minimum node is
    enough, and the alphabet size bounds each such group. Splits are compared by a 128-bit hash.
    The text outside a split's chunk is hashed once per chunk rather than once per split, which
    keeps strings of thousands of characters cheap.
    """
    text, start, n_deleted, offset = (
        F.col(name) for name in (text_col, "start", "dropped", "at")
    )
    width = _CHUNK_SIZE - 1 + n_deleted
    surrounding_text = (F.left(text, start), F.substr(text, start + width + 1))
    chunks = (
        df.withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.length(text), F.lit(_CHUNK_SIZE)))
        )
        .withColumn("dropped", F.explode(F.lit([0, 1])))
        .select(
            node_col,
            n_deleted,
            F.substr(text, start + 1, width).alias("chunk"),
            F.concat(*map(F.md5, surrounding_text)).alias("outside"),
        )
    )
    chunk = F.col("chunk")
    split_key = (
        F.col("outside"),
        offset,
        F.left(chunk, offset),
        F.substr(chunk, offset + n_deleted + 1),
    )
    split_hashes = (
        chunks.filter(F.length(chunk) >= n_deleted)
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.length(chunk) - n_deleted)))
        .select(
            node_col,
            *(
                F.xxhash64(F.lit(half), *split_key).alias(half)
                for half in ("high", "low")
            )
        )
    )
    min_node = F.min(node_col).over(Window.partitionBy("high", "low"))
    return split_hashes.select(min_node.alias("a"), F.col(node_col).alias("b")).filter(
        F.col("a") != F.col("b")
    )
