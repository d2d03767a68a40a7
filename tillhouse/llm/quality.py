"""Score document quality with two heuristic rules and boosted trees over text statistics."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.boosting import BoostingParams, Forest
from tillhouse.llm.frames import sanitize_text, with_struct_fields
from tillhouse.llm.tasks import Columns, per_text
from tillhouse.llm.text_statistics import COUNTS, FEATURES, measure_texts

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Features where a higher value can only raise (1) or lower (-1) the score, regardless of labels.
MONOTONE_CONSTRAINTS = {
    "log_words": 1,
    "letter_share": 1,
    "distinct_word_share": 1,
    "symbol_share": -1,
    "capital_share": -1,
    "digit_share": -1,
    "top_word_share": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
}

_QUALITY_RESULT_FIELDS = {
    **dict.fromkeys(COUNTS, "long"),
    "base_failed": "boolean",
    "kept": "boolean",
    "quality_score": "double",
}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    boosting: BoostingParams = BoostingParams(),
    constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Forest:
    """Train a classifier to separate high-quality (label 1) from low-quality (label 0) documents.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their id. This bounds
    both the broadcast labels and the features collected to the driver. Labels that are null, aren't
    0 or 1 or have a null id are ignored, and conflicting labels resolve to the lower one. Duplicate
    rows count once. A model fitted on no examples rejects nothing.
    """
    if unknown := constraints.keys() - set(FEATURES):
        raise ValueError(f"there are no features named {sorted(unknown)}")
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
        )
        .filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    features_udf = per_text(
        docs.sparkSession, measure_texts, ", ".join(f"{f} double" for f in FEATURES)
    )
    examples = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .select("id", "label", features_udf(sanitize_text("text")).alias("features"))
        .select("id", "label", "features.*")
        .distinct()
        .orderBy(F.xxhash64("id", *FEATURES), "id")
        .limit(max_examples)
        .toArrow()
    )
    constraint_signs = [constraints.get(name, 0) for name in FEATURES]
    return boosting.fit(
        _feature_matrix(examples), examples["label"].to_numpy(), constraint_signs
    )


def score_quality(
    docs: DataFrame, model: Forest, *, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add the counts from :func:`measure_texts`, ``base_failed``, ``kept`` and ``quality_score``.

    A document fails the base rules if it has fewer than ``MIN_WORDS`` words, or if more than
    ``MAX_REPEAT_PERCENT`` percent of them are in repeated n-grams. It is kept if it passes both
    rules and its predicted probability of being high quality is at least ``min_score``.

    Each row is scored independently on its full text, without a shuffle, so duplicate rows are
    preserved and empty input gives an empty result. A null text has no words. Other columns are
    passed through, except that those with the same name as an added column are replaced.
    """
    return with_struct_fields(
        docs,
        _quality_result_column(docs, model, min_score, text_col),
        _QUALITY_RESULT_FIELDS,
    )


def drop_low_quality(
    docs: DataFrame, model: Forest, *, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with the schema unchanged."""
    return docs.filter(_quality_result_column(docs, model, min_score, text_col)["kept"])


def _quality_result_column(
    docs: DataFrame, model: Forest, min_score: float, text_col: str
) -> Column:
    def score_batch(texts: pa.Array) -> Columns:
        stats = measure_texts(texts)
        is_repetitive = (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
        )
        base_failed = (stats["n_words"] < MIN_WORDS) | is_repetitive
        score = model.probability(_feature_matrix(stats))
        passes_filter = ~base_failed & (score >= min_score)
        return {
            **stats,
            "base_failed": base_failed,
            "kept": passes_filter,
            "quality_score": score,
        }

    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _QUALITY_RESULT_FIELDS.items()
    )
    return per_text(docs.sparkSession, score_batch, schema)(sanitize_text(text_col))


def _feature_matrix(columns: Columns) -> np.ndarray:
    return np.column_stack([np.asarray(columns[name], float) for name in FEATURES])
