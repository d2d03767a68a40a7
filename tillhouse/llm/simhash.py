"""Near-duplicate detection using SimHash fingerprints and the pigeonring filter."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.frames import document_key, lookup_documents, sanitize_text
from tillhouse.llm.pigeonring import Pigeonring, link_fingerprints
from tillhouse.llm.tasks import Columns, per_text
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a 64-bit SimHash by strict bitwise majority vote over the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time. Text
    with fewer than ``shingle_words`` words is one shingle; text with no words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    n_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents transitively by fingerprint Hamming distance of at most ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a signed 64-bit integer) and
    ``component_id``, the smallest id in the group. The search is exact: ``max_bucket_size`` only
    limits how many fingerprints are compared in one bucket. Fingerprints are deduplicated first.

    Null texts and texts with no words have fingerprint 0 and are matched normally. Rows that share
    an id are grouped by their own texts. ``component_id`` is null only if all ids in the group are
    null. Empty input gives empty output, and other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    groups = materialize(
        _group_fingerprints(fingerprints, max_distance, max_bucket_size), "groups"
    )
    return lookup(fingerprints, groups, ["fingerprint"]).select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` group, with columns unchanged.

    The row with the smallest id is kept, with ties broken by a hash of the text.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    canonical_keys = (
        _group_fingerprints(fingerprints, max_distance, max_bucket_size)
        .filter("is_first")
        .select("keeper")
    )
    return lookup_documents(canonical_keys, docs, document_key(id_col, text_col))


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batch(texts: pa.Array) -> Columns:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        bits = np.array(
            [fingerprint(text, shingle_words) for text in encoded], np.uint64
        )
        return {"bits": bits.view(np.int64)}

    bits = per_text(docs.sparkSession, fingerprint_batch, "bits long")(
        sanitize_text(text_col)
    )["bits"]
    fingerprints = docs.select(
        document_key(id_col, text_col).alias("key"), bits.alias("fingerprint")
    )
    return materialize(fingerprints, "fingerprints")


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Map each distinct fingerprint to the key of its group's canonical document.

    ``is_first`` marks the fingerprint of the canonical document itself.
    """
    sort_key = F.struct(F.col("key.id").isNull().alias("nameless"), "key")
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own")),
        "distinct",
    )
    edges = link_fingerprints(
        vertices.select("fingerprint"), Pigeonring(max_distance), max_bucket_size
    )
    groups = connected_components(vertices, edges, "fingerprint", least=F.min("own"))
    is_first = (F.col("own") == F.col("least")).alias("is_first")
    return groups.select("fingerprint", F.col("least.key").alias("keeper"), is_first)
