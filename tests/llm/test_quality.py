"""Tests for document statistics, gradient-boosted trees and quality filtering."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import bag
from tests.llm.samples import (
    create_df,
    edge_case_documents,
    generate_prose,
    read_table_rows,
    split_words,
)
from tillhouse.llm import queries
from tillhouse.llm.boosting import BoostingParams
from tillhouse.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tillhouse.llm.text_statistics import COUNTS, measure_texts
from tillhouse.sources.inputs import read_input

LABELS_SCHEMA = "doc_id long, quality int"


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, len(words) < 10 or 100 * len(repeated) > 20 * len(words)


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab#é \n\r", max_size=80), min_size=1, max_size=5))
def test_text_statistics_match_brute_force(texts):
    actual = measure_texts(pa.array(texts))
    assert list(zip(*(actual[name] for name in COUNTS))) == [
        reference_quality_metrics(text)[:5] for text in texts
    ]


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rows = np.random.default_rng(0).random((3000, 3))
    labels = (rows[:, 0] - rows[:, 1] + 0.4 * np.sin(12 * rows).sum(axis=1) > 0).astype(
        float
    )

    def compute_slopes(model, feature):
        grid = np.repeat(rows[:50], 40, axis=0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        return np.diff(model.probability(grid).reshape(50, 40))

    unconstrained, constrained = (
        BoostingParams().fit(rows, labels, signs) for signs in ([0, 0, 0], [1, -1, 0])
    )
    assert np.mean((unconstrained.probability(rows) > 0.5) == labels) > 0.93
    assert (
        compute_slopes(unconstrained, 0).min() < -0.01
        and compute_slopes(constrained, 2).min() < -0.01
    )
    assert (
        compute_slopes(constrained, 0).min() >= -1e-12
        and compute_slopes(constrained, 1).max() <= 1e-12
    )

    def get_leaf_value(node, row):
        while constrained.left[node] != node:
            goes_left = row[constrained.feature[node]] <= constrained.threshold[node]
            node = constrained.left[node] if goes_left else constrained.right[node]
        return constrained.value[node]

    margins = [
        constrained.bias + sum(get_leaf_value(root, row) for root in constrained.roots)
        for row in rows[:20]
    ]
    assert np.allclose(
        constrained.probability(rows[:20]), 1 / (1 + np.exp(-np.array(margins)))
    )


def test_only_base_rules_apply_without_labels(spark):
    rows = edge_case_documents()
    docs = create_df(spark, rows, clashing=["kept", "n_words", "label", "_fields"])
    model = fit_quality_model(docs, create_df(spark, [], LABELS_SCHEMA))
    actual = score_quality(docs, model).select("doc_id", *COUNTS, "base_failed", "kept")
    assert bag(actual) == bag(
        (n, *reference_quality_metrics(text), not reference_quality_metrics(text)[-1])
        for n, text in rows
    )
    passing_rows = [
        (*row, *["mine"] * 4)
        for row in rows
        if not reference_quality_metrics(row[1])[-1]
    ]
    assert bag(drop_low_quality(docs, model)) == bag(passing_rows)
    assert score_quality(create_df(spark, []), model).collect() == []


def test_fit_handles_edge_case_labels_and_max_examples(spark):
    rows = [
        (n, generate_prose(n).upper() if n % 2 else generate_prose(n))
        for n in range(200)
    ] + [(200, None)]
    labels = [(n, 1) for n in range(201)] + [(n, 0) for n in range(1, 200, 2)]
    labels += [(None, 0), (0, None), (2, -1), (999, 1)]
    docs = create_df(spark, rows + rows[:50])
    model = fit_quality_model(
        docs, create_df(spark, labels, LABELS_SCHEMA), max_examples=60
    )
    assert {row.doc_id for row in drop_low_quality(docs, model).collect()} == set(
        range(0, 200, 2)
    )


def test_held_out_accuracy(spark, medium_data):
    docs, labels = (
        read_input(spark, medium_data, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.filter("doc_id % 3 > 0"))
    scored_df = score_quality(docs, model).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    confusion_matrix = bag(
        scored_df.filter("NOT base_failed").select("quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]


def test_document_quality_on_sample_data(spark, sample_data):
    rows = read_table_rows(sample_data, "documents", "doc_id", "text")
    actual = queries.document_quality(spark, sample_data).collect()
    assert bag(row[:7] for row in actual) == bag(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)
    assert any(not row.kept and not row.base_failed for row in actual)
