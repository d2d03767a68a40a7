"""Word-based language identification with character n-gram backoff for out-of-vocabulary words.

This is the backoff scheme of Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method
for language identification". A word seen in any language is scored by its log frequency in each.
Any other word gets the mean score of its longest n-grams seen in any language. A word or n-gram
missing from a language is assigned a fixed low frequency for that language.

The model is stored as two DataFrames, so it can hold every word and n-gram in the training data.
"""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    collect_top_rows,
    add_lookup_sums,
    unique_column_name,
    sanitize_text,
)
from tillhouse.llm.ragged import (
    Words,
    group_into_lists,
    flatten_code_points,
    flatten_string_lists,
    ranges,
    chunk_texts,
)
from tillhouse.llm.tasks import Columns, aggregate_counts, map_batches, per_text
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

UNDETERMINED = "und"

# A column with more distinct labels than ISO 639-3 has codes can't be a language column.
_MAX_LANGUAGES = 8_000
# An odd 64-bit multiplier for the polynomial hash of an n-gram's code points.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """The model returned by :func:`fit_language_model`. ``languages`` is sorted by name.

    ``words`` and ``grams`` have one row per ``feature``, with its ``count`` and a gain for each
    language: the log10 ratio of its frequency in that language to the missing-feature frequency.
    ``grams`` also has a ``length`` column.
    """

    languages: tuple[str, ...]
    words: DataFrame
    grams: DataFrame
    longest_gram: int

    @property
    def gains(self) -> list[str]:
        return _gain_column_names(self.languages)


def fit_language_model(
    docs: DataFrame,
    *,
    longest_gram: int = 5,
    missing_frequency: float = 1e-8,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model by counting the words and n-grams of all labelled documents per language.

    Words are lowercased runs of letters and combining marks. Every text is counted in full, with no
    pruning. ``missing_frequency`` is lowered where needed, so that a feature seen once is at least
    ten times as frequent as a missing one.

    Rows with a null language or no letters are skipped, and duplicate rows are each counted.
    Other columns are ignored.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).filter(F.col("lang").isNotNull())
    word_counts = materialize(
        aggregate_counts(labelled, _count_words, "lang string, feature string"), "words"
    )
    labels = word_counts.select("lang").distinct().take(_MAX_LANGUAGES + 1)
    if len(labels) > _MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} holds more than {_MAX_LANGUAGES} different languages"
        )
    languages = tuple(sorted(row.lang for row in labels))

    count_ngrams = functools.partial(_count_ngrams, longest=longest_gram)
    ngram_counts = aggregate_counts(
        word_counts, count_ngrams, "lang string, length int, feature long"
    )
    return LanguageModel(
        languages,
        _build_gain_table(word_counts, [], languages, missing_frequency),
        _build_gain_table(
            materialize(ngram_counts, "grams"), ["length"], languages, missing_frequency
        ),
        longest_gram,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    max_broadcast: int = 2**20,
    keep_text: bool = True,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on each row's full text.

    The score is the normalised likelihood of the predicted language. Since words aren't
    independent, evidence is scaled to grow with the square root of the word count. Ties, such as
    for a script not seen in training, are broken by language name.

    The most frequent words and n-grams, up to ``max_broadcast`` gain values per table, are
    broadcast and scored map-side. The rest are joined to the full model, so the limit doesn't
    affect results. The input rows pass through that join, which is far cheaper with
    ``keep_text=False``.

    Null text, text without letters, and any text scored by an empty model yield ``und`` and 0.
    Duplicate rows are preserved and empty input yields empty output. Other columns pass through,
    except that existing ``lang_pred`` and ``score`` columns are replaced.
    """
    drop_cols = ["lang_pred", "score", *([] if keep_text else [text_col])]
    if not model.languages:
        defaults = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        return docs.drop(*drop_cols).withColumns(defaults)

    gain_cols = model.gains
    broadcast_words = _broadcast_top_features(
        model.words, max_broadcast // len(gain_cols)
    )
    score_udf = per_text(
        docs.sparkSession,
        lambda texts: _score_common_words(texts, broadcast_words.value, gain_cols),
        f"n_words long, rare array<string>, {_double_columns_ddl(gain_cols)}",
    )
    evidence_col = unique_column_name(docs, "_evidence")
    evidence = F.struct(
        F.monotonically_increasing_id().alias("row"),
        score_udf(sanitize_text(text_col)).alias("found"),
    )
    partial_scores = materialize(
        docs.withColumn(evidence_col, evidence).drop(*drop_cols), "evidence"
    ).select(
        F.struct("*").withField(evidence_col, F.lit(0)).alias("own"),
        f"{evidence_col}.row",
        f"{evidence_col}.found.*",
    )
    rare_words = partial_scores.select(F.explode("rare").alias("word")).distinct()
    scored = add_lookup_sums(
        partial_scores,
        "row",
        "rare",
        _compute_word_gains(rare_words, model, max_broadcast),
        "word",
    )
    return scored.select("own.*", *_prediction_columns(model)).drop(evidence_col)


def _gain_column_names(languages: Sequence[str]) -> list[str]:
    return [f"gain_{index}" for index in range(len(languages))]


def _double_columns_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


def _broadcast_top_features(features: DataFrame, limit: int) -> Broadcast:
    top_features = collect_top_rows(features, "count", limit).drop_columns("count")
    return features.sparkSession.sparkContext.broadcast(top_features.combine_chunks())


def _build_gain_table(
    counts: DataFrame,
    group_cols: list[str],
    languages: Sequence[str],
    missing_frequency: float,
) -> DataFrame:
    """Pivot counts into one row of gains per feature, normalised by language and ``group_cols``."""
    totals = counts.groupBy("lang", *group_cols).agg(F.sum("count").alias("total"))
    totals = materialize(totals, "totals")
    frequency_floor = min(
        missing_frequency, 0.1 / (totals.agg(F.max("total")).first()[0] or 1)
    )
    gain = F.log10(F.col("count") / F.col("total") / frequency_floor)
    gain_aggs = (
        F.max(F.when(F.col("lang") == lang, gain).otherwise(0.0)).alias(name)
        for lang, name in zip(languages, _gain_column_names(languages))
    )
    by_feature = lookup(counts, totals, ["lang", *group_cols]).groupBy(
        *group_cols, "feature"
    )
    return materialize(
        by_feature.agg(F.sum("count").alias("count"), *gain_aggs), "gains"
    )


def _score_common_words(
    texts: pa.Array, common_words: pa.Table, gain_cols: Sequence[str]
) -> Columns:
    """Sum the gains of each text's common words and list its remaining words."""
    tokens = Words.of(texts)
    words, token_indices = _extract_words(tokens.vocabulary)
    feature_indices = pc.index_in(words, common_words["feature"])

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return tokens.total(np.bincount(token_indices, values, len(tokens.vocabulary)))

    rare_indices = np.flatnonzero(
        feature_indices.is_null().to_numpy(zero_copy_only=False)
    )
    n_rare = np.bincount(token_indices[rare_indices], minlength=len(tokens.vocabulary))
    rare_token_positions = np.flatnonzero(n_rare[tokens.codes])
    codes = tokens.codes[rare_token_positions]
    rare_words = words.take(
        rare_indices[ranges((np.cumsum(n_rare) - n_rare)[codes], n_rare[codes])]
    )
    return {
        "n_words": sum_per_document(np.ones(len(words))).astype(np.int64),
        "rare": group_into_lists(
            rare_words,
            np.repeat(tokens.owners[rare_token_positions], n_rare[codes]),
            len(texts),
        ),
        **{
            name: sum_per_document(
                common_words[name].take(feature_indices).fill_null(0).to_numpy()
            )
            for name in gain_cols
        },
    }


def _compute_word_gains(
    words: DataFrame, model: LanguageModel, max_broadcast: int
) -> DataFrame:
    """Look up gains for distinct words, backing off to the mean of their longest known n-grams."""
    gain_cols = model.gains
    longest = model.longest_gram
    broadcast_ngrams = _broadcast_top_features(
        model.grams, max_broadcast // len(gain_cols)
    )
    known_words = model.words.select(F.col("feature").alias("word"), *gain_cols)
    word_gains = materialize(words.join(known_words, "word", "left"), "tried")
    backoff_steps = map_batches(
        word_gains.filter(F.isnull(gain_cols[0])).select("word"),
        lambda batches: _score_ngrams_with_backoff(
            batches, broadcast_ngrams.value, longest, gain_cols
        ),
        f"word string, length int, n_known long, rare array<long>, {_double_columns_ddl(gain_cols)}",
    )
    backoff_steps = materialize(backoff_steps, "backoff")

    rare_ngrams = backoff_steps.select(
        "word", "length", F.explode("rare").alias("feature")
    )
    matched = lookup(rare_ngrams, model.grams, ["length", "feature"])
    matched = matched.select("word", "length", F.lit(1).alias("n_known"), *gain_cols)
    mean_gains = (
        matched.unionByName(backoff_steps.drop("rare").filter("n_known > 0"))
        .groupBy("word", "length")
        .agg(*((F.sum(name) / F.sum("n_known")).alias(name) for name in gain_cols))
    )
    backoff_gains = mean_gains.groupBy("word").agg(
        *(F.max_by(name, "length").alias(name) for name in gain_cols)
    )
    return word_gains.filter(F.isnotnull(gain_cols[0])).union(backoff_gains)


def _score_ngrams_with_backoff(
    batches: Iterator[pa.RecordBatch],
    common_ngrams: pa.Table,
    longest: int,
    gain_cols: Sequence[str],
) -> Iterator[Columns]:
    """For each word and n-gram length, sum the gains of its common n-grams and list the rest.

    Backoff stops at the first length with a common n-gram, since shorter ones would never be used.
    """
    by_length = {
        n: common_ngrams.filter(pc.equal(common_ngrams["length"], n))
        for n in range(longest, 0, -1)
    }
    for words in (
        batch["word"][chunk]
        for batch in batches
        for chunk in chunk_texts(batch["word"])
    ):
        for length, table in by_length.items():
            ngrams, word_indices = _hash_ngrams(words, length)
            feature_indices = pc.index_in(ngrams, table["feature"])
            is_rare = feature_indices.is_null().to_numpy(zero_copy_only=False)
            matched, matched_word_indices = (
                table.take(feature_indices.drop_null()),
                word_indices[~is_rare],
            )
            n_known = np.bincount(matched_word_indices, minlength=len(words))
            yield {
                "word": words,
                "length": np.full(len(words), length),
                "n_known": n_known,
                "rare": group_into_lists(
                    ngrams.filter(is_rare), word_indices[is_rare], len(words)
                ),
                **{
                    name: np.bincount(matched_word_indices, matched[name], len(words))
                    for name in gain_cols
                },
            }
            if not len(words := words.filter(n_known == 0)):
                break


def _prediction_columns(model: LanguageModel) -> list[Column]:
    """Build ``lang_pred`` and ``score``, rounding gains so summation order can't break a tie."""
    evidence = F.array(*(F.rint(F.col(name) * 1e9) / 1e9 for name in model.gains))
    best_lang = F.lit(list(model.languages))[
        F.array_position(evidence, F.array_max(evidence)) - 1
    ]
    log_ratios = F.zip_with(
        evidence,
        F.array_repeat(F.array_max(evidence), len(model.gains)),
        lambda a, b: a - b,
    )
    ratio_sum = F.aggregate(
        log_ratios, F.lit(0.0), lambda acc, x: acc + F.pow(10.0, x / F.sqrt("n_words"))
    )
    has_words = F.col("n_words") > 0
    return [
        F.when(has_words, best_lang).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(has_words, 1 / ratio_sum).otherwise(0.0).alias("score"),
    ]


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words in ``tokens`` and the index of each word's source token."""
    words, token_indices = flatten_string_lists(
        pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    )
    has_letter = pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)
    return words.filter(has_letter), token_indices[has_letter]


def _hash_ngrams(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return n-gram hashes and their word indices. For n > 1, a space pads each end of a word."""
    if length > 1:
        words = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    code_points, word_indices = flatten_code_points(words)
    n_starts = max(len(code_points) - length + 1, 0)
    hashes = np.zeros(n_starts, np.uint64)
    for offset in range(length):
        hashes = hashes * _HASH_BASE + code_points[offset : offset + n_starts]
    within_word = word_indices[:n_starts] == word_indices[length - 1 :]
    return (
        pa.array(hashes[within_word].view(np.int64)),
        word_indices[:n_starts][within_word],
    )


def _count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
    for lang in batch["lang"].unique():
        texts = batch["text"].filter(pc.equal(batch["lang"], lang))
        for chunk in chunk_texts(texts):
            tokens = Words.of(texts[chunk])
            words, token_indices = _extract_words(tokens.vocabulary)
            counts = tokens.occurrences()[token_indices]
            yield {
                "lang": pa.repeat(lang, len(words)),
                "feature": words,
                "count": counts,
            }


def _count_ngrams(batch: pa.RecordBatch, longest: int) -> Iterator[Columns]:
    for words in (batch[chunk] for chunk in chunk_texts(batch["feature"])):
        for length in range(1, longest + 1):
            ngrams, word_indices = _hash_ngrams(words["feature"], length)
            yield {
                "lang": words["lang"].take(word_indices),
                "length": np.full(len(ngrams), length),
                "feature": ngrams,
                "count": words["count"].take(word_indices),
            }
