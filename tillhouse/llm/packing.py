"""Pack documents into training sequences with sum-of-squares bin packing.

The algorithm (Csirik et al., "On the sum-of-squares algorithm for bin packing") counts the
partially filled sequences at each fill level, and places each incoming document so as to minimize
the sum of the squared counts. This keeps gaps of all sizes available, so most documents find one
that they fill exactly.
"""

import itertools
import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import sanitize_text
from tillhouse.llm.ragged import chunk_texts
from tillhouse.llm.tasks import map_to_rows
from tillhouse.llm.tokens import ID_TYPE, Vocabulary

# Low bits of a sequence id that hold its index within the shard. The high bits hold the shard.
_SEQUENCE_BITS = 32
_COPIES_PER_RUN = 1024


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    document: Any
    occurrence: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, size: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + size, ids=self.ids[size:])
        return self._replace(ids=self.ids[:size]), remainder


PackedSequence = list[Piece]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.002,
    docs_per_shard: int = 2048,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``occurrence``, ``doc_tokens``, ``start`` and ``length``
    in the document, ``sequence_id``, ``offset`` in the sequence, and ``ids`` as little-endian
    uint32 values. Each document ends with ``end_id``, and every token is in exactly one piece.

    Documents are sharded by a seeded hash, which mixes sources and duplicates and makes the result
    independent of input partitioning and retries. A long document fills whole sequences, and its
    remainder is placed by the sum-of-squares rule. If a shard's padding fraction then exceeds
    ``max_padding``, its least-filled sequences are split to fill the gaps in the others. Set
    ``max_padding`` to 1 to disable this.

    A null or empty text produces only ``end_id``. A null id is treated like any other id. Duplicate
    rows are all packed, and numbered from 0 in ``occurrence``. Empty input gives an empty result.
    Other columns are ignored.
    """
    if capacity < 1 or docs_per_shard < 1:
        raise ValueError("capacity and docs_per_shard must be positive")
    df = docs.select(
        F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    n_rows, n_ids = df.agg(F.count("*"), F.count_distinct(F.struct("doc_id"))).first()
    df = (
        df.selectExpr("*", "0L AS occurrence")
        if n_ids == n_rows
        else _with_occurrence_index(df)
    )
    n_shards = max(1, math.ceil(n_rows / docs_per_shard))
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = (
        df.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text", "occurrence"))
        .withColumn("shard", F.pmod("draw", F.lit(n_shards)))
        .repartitionById(min(n_shards, n_partitions), F.col("shard").cast("int"))
        .sortWithinPartitions("shard", "draw", "doc_id")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        documents = _tokenize_batches(batches, vocabulary, end_id)
        for shard, shard_docs in itertools.groupby(documents, itemgetter(0)):
            sequences = pack_sequences(
                map(itemgetter(1), shard_docs), capacity, max_padding
            )
            for sequence_id, sequence in enumerate(sequences, shard << _SEQUENCE_BITS):
                yield from _to_piece_rows(sequence, sequence_id)

    schema = (
        f"doc_id {df.dtypes[0][1]}, occurrence long, doc_tokens long, start long, length long, "
        "sequence_id long, offset long, ids binary"
    )
    return map_to_rows(sharded, pack_partition, schema)


def pack_sequences(
    documents: Iterable[Piece], capacity: int, max_padding: float, max_open: int = 8192
) -> Iterator[PackedSequence]:
    """Pack documents in input order, flushing the open sequences when there are ``max_open``."""
    open_sequences = OpenSequences(capacity)
    n_full = 0
    for remainder in documents:
        while len(remainder.ids) > capacity:
            full_piece, remainder = remainder.cut(capacity)
            n_full += 1
            yield [full_piece]
        # The ids are a view into the batch; copy them so that the batch can be freed.
        if full_sequence := open_sequences.place(
            remainder._replace(ids=remainder.ids.copy())
        ):
            n_full += 1
            yield full_sequence
        elif open_sequences.counts.sum() >= max_open:
            yield from open_sequences.close(n_full, max_padding)
            open_sequences = OpenSequences(capacity)
            n_full = 0
    yield from open_sequences.close(n_full, max_padding)


class OpenSequences:
    """Partially filled sequences. ``counts[level]`` is the number with exactly ``level`` tokens."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._at_level: dict[int, list[PackedSequence]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level at which placing a piece minimizes the sum of squares.

        Ties go to the highest level. Level 0 opens a new sequence. Empty and full sequences don't
        count towards the sum.
        """
        max_level = self.capacity - size
        eligible_counts = self.counts[: max_level + 1]
        source_delta = np.where(eligible_counts > 0, 1.0 - 2 * eligible_counts, np.inf)
        target_delta = 2.0 * self.counts[size:] + 1
        source_delta[0] = target_delta[-1] = 0
        return max_level - int(np.argmin((source_delta + target_delta)[::-1]))

    def place(self, piece: Piece) -> PackedSequence | None:
        """Add a piece to the best sequence, and remove and return that sequence if it is full."""
        level = self.best_level(len(piece.ids))
        sequence = []
        if level:
            sequence = self._at_level[level].pop()
            self.counts[level] -= 1
        sequence.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return sequence
        self._at_level[level].append(sequence)
        self.counts[level] += 1
        return None

    def close(self, n_full: int, max_padding: float) -> Iterator[PackedSequence]:
        """Flush all open sequences, splitting as few as possible to meet the padding limit."""
        sequences = deque(
            seq for level in sorted(self._at_level) for seq in self._at_level[level]
        )
        padding = sum(map(self._room, sequences))
        unplaced = []
        while padding >= self.capacity * max(
            1, max_padding * (n_full + len(sequences))
        ):
            unplaced += sequences.popleft()
            padding -= self.capacity
        for sequence in sequences:
            while unplaced and (free_space := self._room(sequence)):
                piece, remainder = unplaced.pop().cut(free_space)
                sequence.append(piece)
                if len(remainder.ids):
                    unplaced.append(remainder)
            yield sequence

    def _room(self, sequence: PackedSequence) -> int:
        return self.capacity - sum(len(piece.ids) for piece in sequence)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    A sequence is padded to ``capacity``, unless its length is a power of two and so can be batched
    with others of that length.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        ids, capacity * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _with_occurrence_index(df: DataFrame) -> DataFrame:
    """Number duplicate rows with an ``occurrence`` index, so that they spread across shards.

    To avoid skew, duplicates are counted rather than collected, and large groups are expanded
    again across several tasks.
    """
    last_index = F.col("count") - 1
    run_start = F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_RUN)))
    runs = df.groupBy("doc_id", "text").count().withColumn("first", run_start)
    runs = runs.filter("first = 0").union(
        runs.filter("first > 0").repartition("doc_id", "first")
    )
    occurrences = F.sequence(
        "first", F.least(F.col("first") + _COPIES_PER_RUN - 1, last_index)
    )
    return runs.select("doc_id", "text", F.explode(occurrences).alias("occurrence"))


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[tuple[int, Piece]]:
    """Yield ``(shard, piece)`` for each document, with all of its tokens in a single piece."""
    for chunk in (
        batch[span] for batch in batches for span in chunk_texts(batch["text"])
    ):
        ids, offsets = vocabulary.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = (offsets + np.arange(len(offsets))).tolist()
        rows = chunk.drop_columns("text").to_pylist()
        for row, start, end in zip(rows, offsets, offsets[1:]):
            piece = Piece(
                row["doc_id"], row["occurrence"], end - start, 0, ids[start:end]
            )
            yield row["shard"], piece


def _to_piece_rows(sequence: PackedSequence, sequence_id: int) -> Iterator[dict]:
    offset = 0
    for piece in sequence:
        yield {
            "doc_id": piece.document,
            "occurrence": piece.occurrence,
            "doc_tokens": piece.doc_tokens,
            "start": piece.start,
            "length": len(piece.ids),
            "sequence_id": sequence_id,
            "offset": offset,
            "ids": piece.ids.tobytes(),
        }
        offset += len(piece.ids)
