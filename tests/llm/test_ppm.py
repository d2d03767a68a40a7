"""Tests for prediction by partial matching (PPM) and unigram language model scoring."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import (
    ascii_lower,
    create_df,
    edge_case_documents,
    generate_prose,
    read_table_rows,
    split_words,
)
from tillhouse.llm import queries
from tillhouse.llm.ppm import score_texts, train_trie
from tillhouse.llm.unigram import count_words, score_words

TRAINING_TEXTS = [
    generate_prose(7, 300),
    generate_prose(7, 300),
    generate_prose(8),
    "Émile one",
    None,
]


def steps(text, order):
    padded = b"\xff" * order + (text or "").encode() + b"\xff"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def reference_ppm(training_texts, order):
    """Return a reference PPM scorer that escapes to shorter contexts with explicit exclusion."""
    context_counts = defaultdict(Counter)
    for context, byte in (
        step for text in training_texts for step in steps(text, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1

    def probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (context_counts.get(context[start:]) for start in range(order + 1))
        ):
            weights = {
                b: 2 * count - 1 for b, count in counts.items() if b not in excluded
            }
            total_weight = sum(weights.values()) + len(counts)
            if byte in weights:
                return escape_prob * weights[byte] / total_weight
            escape_prob *= len(counts) / total_weight
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return lambda text: math.fsum(
        n * math.log10(probability(*step))
        for step, n in Counter(steps(text, order)).items()
    )


def reference_unigram(training_texts):
    def tokenize(text):
        return [*split_words(ascii_lower(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1

    def score(text):
        freqs = [counts[token] for token in tokenize(text)]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            math.fsum(math.log10((c + 1) / smoothed_total) for c in freqs),
        )

    return score, counts.total()


def test_ppm_score_matches_hand_computed_value(spark):
    trie = train_trie(create_df(spark, [(1, "aab")]), order=1)
    # "b" escapes from the start context (1/2), then has probability 1 / (8 - 3) with "a" excluded.
    # The end marker follows "b" with probability 1/2.
    row = score_texts(create_df(spark, [(1, "b")]), trie).first()
    assert row[1:] == pytest.approx((1, math.log10(1 / 20), math.log2(20) / 2))
    assert score_texts(create_df(spark, []), trie).collect() == []


@pytest.mark.parametrize(
    ("session", "order", "max_broadcast", "training"),
    [
        ("large", 4, 50, TRAINING_TEXTS),
        ("spark", 6, 0, TRAINING_TEXTS),
        ("spark", 0, 999, TRAINING_TEXTS),
        ("spark", 2, 9, []),
    ],
)
def test_ppm_scores_match_reference(request, session, order, max_broadcast, training):
    spark = request.getfixturevalue(session)
    rows = edge_case_documents()
    trie = train_trie(create_df(spark, enumerate(training)), order)
    docs = create_df(spark, rows, clashing=["score", "row", "rare", "priced"])
    actual = score_texts(docs, trie, max_broadcast=max_broadcast).select(
        "doc_id", "score"
    )
    score = reference_ppm(training, order)
    assert_same_rows(actual.collect(), [(doc_id, score(text)) for doc_id, text in rows])


def test_scores_text_longer_than_one_chunk(spark):
    docs = spark.range(1).selectExpr("id AS doc_id", "repeat('ab', 1500000) AS text")
    score = score_texts(docs, train_trie(docs, order=1)).first().score
    n = 1_500_000
    after_a = n * math.log10(1 - 1 / (2 * n))
    after_b = (n - 1) * math.log10(1 - 3 / (2 * n))
    assert score == pytest.approx(
        math.log10(1 / 2) + after_a + after_b + math.log10(1 / (2 * n))
    )


@pytest.mark.parametrize(
    ("max_broadcast", "training"), [(20, TRAINING_TEXTS), (20, [])]
)
def test_unigram_scores_match_reference(large, max_broadcast, training):
    rows, (score, _) = edge_case_documents(), reference_unigram(training)
    counts = count_words(create_df(large, enumerate(training)))
    actual = score_words(
        create_df(large, rows, clashing=["word"]), counts, max_broadcast=max_broadcast
    )
    assert_same_rows(
        actual.collect(), [(doc_id, *score(text)) for doc_id, text in rows]
    )


def test_document_likelihoods_on_sample_data(spark, sample_data):
    texts = dict(read_table_rows(sample_data, "documents", "doc_id", "text"))
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts}
    training_texts = [
        ascii_lower(text) for doc_id, text in texts.items() if not held_out[doc_id]
    ]
    (score_unigram, n_tokens), score_ppm = reference_unigram(
        training_texts
    ), reference_ppm(training_texts, 4)
    actual = queries.document_likelihoods(spark, sample_data).select(
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    expected = [
        (
            doc_id,
            held_out[doc_id],
            n_tokens,
            *score_unigram(text),
            score_ppm(ascii_lower(text)),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(actual.collect(), expected)
