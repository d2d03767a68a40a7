"""Link 64-bit fingerprints within a small Hamming distance, using the pigeonring principle.

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits,
there is a start segment from which every chain of l segments has at most l * d / m differing bits
(Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search"). The first
thresholds are below one bit, so that prefix of the chain (its head) must match exactly and serves
as the bucket key. Within a bucket, the longer chains prune the candidates, and only the remaining
pairs get the full Hamming distance check.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.ragged import chunk_by_size, sizes_to_parent_indices
from tillhouse.llm.tasks import Columns, map_batches
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

ALL_BITS = -1

# A bucket's ring is built over the ``free`` bits. Its members agree on the ``shared`` bits: all
# non-free bits, plus the head of the chain that begins at segment ``start``.
_BUCKET_KEY = ["free", "start", "shared"]
_MEMBER_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class Pigeonring:
    """The ring for a maximum Hamming distance, with just enough segments for two-segment heads."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 8:
            raise ValueError("near duplicates differ in 0 to 7 of 64 bits")

    @property
    def n_segments(self) -> int:
        return 2 * self.max_distance + 1

    @property
    def budgets(self) -> list[int]:
        """Distance thresholds for chains of 1, 2, ... segments. The last covers the whole ring."""
        lengths = range(1, self.n_segments + 1)
        return [length * self.max_distance // self.n_segments for length in lengths]

    def chains(self, free: int) -> np.ndarray:
        """Return the masks of all chains over the ``free`` bits, indexed by start and length."""
        return _build_chain_masks(free, self.n_segments)

    def heads(self, free: int) -> list[int]:
        """Return the mask of the longest chain that must match exactly, for each start segment."""
        return self.chains(free)[:, self.budgets.count(0) - 1].view(np.int64).tolist()


def link_fingerprints(
    fingerprints: DataFrame, ring: Pigeonring, max_bucket_size: int
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect distinct near-duplicate fingerprints.

    The connected components are the same as for the full set of near-duplicate pairs, but each
    bucket yields fewer edges than it has members. Buckets larger than ``max_bucket_size`` are not
    collected: a new ring is built over the bits that vary among their members, and they are split
    in the same way until all buckets are small.
    """
    initial_ring = {
        "free": F.lit(ALL_BITS).cast("long"),
        "heads": F.lit(ring.heads(ALL_BITS)),
    }
    members = fingerprints.withColumns(initial_ring)
    small_buckets = []
    while True:
        key_mask = F.bitwise_not("free").bitwiseOR(F.col("head"))
        bucketed = members.select(
            "*", F.posexplode("heads").alias("start", "head")
        ).select(
            "fingerprint",
            "free",
            "start",
            F.col("fingerprint").bitwiseAND(key_mask).alias("shared"),
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        stats = bucketed.groupBy(*_BUCKET_KEY).agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        can_split = F.bit_count("varying") >= ring.n_segments
        oversized = materialize(
            stats.filter((F.col("size") > max_bucket_size) & can_split), "crowded"
        )
        small_buckets.append(
            lookup(bucketed, oversized, _BUCKET_KEY, "left_anti")
            .groupBy(*_BUCKET_KEY)
            .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
            .filter(F.size("members") > 1)
        )
        if oversized.isEmpty():
            break
        members = _assign_new_rings(lookup(bucketed, oversized, _BUCKET_KEY), ring)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for span in chunk_by_size(
                batch["members"].value_lengths().to_numpy(), _MEMBER_BATCH_SIZE
            ):
                yield _build_spanning_links(batch[span], ring)

    buckets = functools.reduce(lambda acc, df: acc.unionByName(df), small_buckets)
    return map_batches(buckets, build_edges, "a long, b long")


def _assign_new_rings(members: DataFrame, ring: Pigeonring) -> DataFrame:
    def add_head_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            free = batch["varying"].dictionary_encode()
            heads = pa.array(map(ring.heads, free.dictionary.to_pylist())).take(
                free.indices
            )
            yield {
                "fingerprint": batch["fingerprint"],
                "free": batch["varying"],
                "heads": heads,
            }

    deduplicated = members.select("fingerprint", "varying").distinct()
    schema = "fingerprint long, free long, heads array<long>"
    return materialize(map_batches(deduplicated, add_head_masks, schema), "members")


def _build_spanning_links(buckets: pa.RecordBatch, ring: Pigeonring) -> Columns:
    """Link each member to the first member of its connected component within the bucket."""
    fingerprints = buckets["members"].flatten().to_numpy()
    bucket_idx = sizes_to_parent_indices(buckets["members"].value_lengths().to_numpy())
    chain_keys = zip(buckets["free"].to_pylist(), buckets["start"].to_pylist())
    chain_masks = np.array([ring.chains(free)[start] for free, start in chain_keys])
    roots = _find_component_roots(
        len(fingerprints),
        *_find_close_pairs(fingerprints.view(np.uint64), bucket_idx, chain_masks, ring),
    )
    is_non_root = roots != np.arange(len(fingerprints))
    return {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}


def _find_close_pairs(
    fingerprints: np.ndarray,
    bucket_idx: np.ndarray,
    chain_masks: np.ndarray,
    ring: Pigeonring,
) -> np.ndarray:
    """Return the index pairs within each bucket that pass the chain and Hamming distance checks.

    Compares each member with the one 1, 2, ... positions after it, vectorized across all buckets.
    """
    bucket_ends = np.cumsum(np.bincount(bucket_idx))[bucket_idx]
    thresholds = [
        (i, threshold) for i, threshold in enumerate(ring.budgets[:-1]) if threshold
    ]
    pairs = []
    active = np.arange(len(fingerprints))
    offset = 1
    while len(active := active[active + offset < bucket_ends[active]]):
        left = active
        diff_bits = fingerprints[active] ^ fingerprints[active + offset]
        for i, threshold in thresholds:
            is_candidate = (
                np.bitwise_count(diff_bits & chain_masks[bucket_idx[left], i])
                <= threshold
            )
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        pairs.append([left, left + offset])
        offset += 1
    return np.concatenate(pairs, axis=1)


def _find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, using vectorized union-find."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots


@functools.lru_cache(maxsize=4096)
def _build_chain_masks(free: int, n_segments: int) -> np.ndarray:
    bits = [1 << position for position in range(64) if free >> position & 1]
    bounds = [len(bits) * i // n_segments for i in range(n_segments + 1)]
    segments = [sum(bits[low:high]) for low, high in zip(bounds, bounds[1:])]
    rotations = (segments[start:] + segments[:start] for start in range(n_segments))
    return np.array([list(accumulate(rotation)) for rotation in rotations], np.uint64)
