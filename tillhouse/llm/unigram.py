"""Unigram language model with add-one smoothing. Unlike PPM, it has no character-level cost."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import collect_top_rows, add_lookup_sums, sanitize_text
from tillhouse.llm.ragged import Words, group_into_lists, chunk_texts
from tillhouse.llm.tasks import Columns, aggregate_counts, per_text
from tillhouse.sources.scratch import materialize

# End-of-text token. The empty string cannot collide with a real word.
END_TOKEN = ""


@dataclass(frozen=True)
class WordCounts:
    """Unigram statistics. ``counts`` has one (``word``, ``count``) row per distinct token."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int


def count_words(docs: DataFrame, text_col: str = "text") -> WordCounts:
    """Count ASCII-lowercased words across all documents, plus one end token per document."""
    texts = docs.select(sanitize_text(text_col).alias("text"))
    counts = materialize(aggregate_counts(texts, _count_tokens, "word string"), "words")
    end_token_count = F.sum(F.when(F.col("word") == END_TOKEN, F.col("count")))
    totals = counts.agg(F.sum("count"), F.count("*"), end_token_count).first()
    return WordCounts(counts, *(total or 0 for total in totals))


def score_words(
    docs: DataFrame,
    model: WordCounts,
    *,
    max_broadcast: int = 2**17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and a log10 probability ``score`` per input row.

    A token seen c times has probability (c + 1) / (tokens + distinct tokens + 1). The
    ``max_broadcast`` most frequent words are broadcast and the rest are looked up with a join, so
    the limit does not affect the scores.

    Null text is scored as a single end token. Null and duplicate IDs pass through unchanged. Empty
    input produces empty output, and other columns are ignored.
    """
    spark = docs.sparkSession
    n_end_tokens = model.n_texts
    broadcast_counts = spark.sparkContext.broadcast(
        collect_top_rows(model.counts, "count", max_broadcast)
    )
    score_udf = per_text(
        spark,
        lambda texts: _score_common_words(texts, broadcast_counts.value, n_end_tokens),
        "n_tokens long, n_known long, score double, rare array<string>",
    )
    partial_scores = docs.select(
        F.col(id_col).alias("doc_id"),
        score_udf(sanitize_text(text_col)).alias("priced"),
    )
    indexed_scores = partial_scores.select(
        "doc_id", "priced.*", F.monotonically_increasing_id().alias("row")
    )
    word_scores = model.counts.select(
        "word", F.lit(1).alias("n_known"), F.log10(F.col("count") + 1).alias("score")
    )
    scored = add_lookup_sums(
        materialize(indexed_scores, "priced"), "row", "rare", word_scores, "word"
    )
    log_normalizer = math.log10(model.n_tokens + model.n_distinct + 1)
    return scored.withColumn(
        "score", F.col("score") - F.col("n_tokens") * log_normalizer
    )


def _count_tokens(batch: pa.RecordBatch) -> Iterator[Columns]:
    for chunk in chunk_texts(batch["text"]):
        words = Words.of(pc.ascii_lower(batch["text"][chunk]))
        yield {"word": words.vocabulary, "count": words.occurrences()}
        yield {"word": [END_TOKEN], "count": [words.n_texts]}


def _score_common_words(
    texts: pa.Array, common_words: pa.Table, n_end_tokens: int
) -> Columns:
    words = Words.of(pc.ascii_lower(texts))
    indices = pc.index_in(words.vocabulary, common_words["word"])
    counts = common_words["count"].take(indices).fill_null(0).to_numpy()
    is_rare = (counts == 0)[words.codes]
    rare_words = words.vocabulary.take(words.codes[is_rare])
    return {
        "n_tokens": words.per_text() + 1,
        "n_known": words.total(counts > 0).astype(np.int64) + (n_end_tokens > 0),
        "score": words.total(np.log10(counts + 1)) + math.log10(n_end_tokens + 1),
        "rare": group_into_lists(rare_words, words.owners[is_rare], len(texts)),
    }
