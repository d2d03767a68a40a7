"""Tests for language identification. The toy languages used here are synthetic."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    create_df,
    edge_case_documents,
    generate_prose,
    read_table_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.language import fit_language_model, identify_languages

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("aa", "Tam, tam tam: kol"),
        ("bb", "tam rux rux rux"),
        (None, "zed"),
        ("cc", None),
    ]
    return fit_language_model(
        create_df(spark, rows, LABELLED_SCHEMA, clashing=["feature", "count"])
    )


def predict(model, *texts, **options):
    docs = create_df(model.words.sparkSession, list(enumerate(texts)))
    predictions = sorted(
        identify_languages(docs, model, keep_text=False, **options).collect()
    )
    return [(row.lang_pred, pytest.approx(row.score)) for row in predictions]


def reference_predict(train_rows, text):
    """Compute the expected language and score without Spark. N-gram size 0 means whole words."""

    def extract_features(input_text, n):
        words = re.findall("[a-z]+", input_text)
        padded = [f" {word} " if n > 1 else word for word in words]
        return (
            [w[i : i + n] for w in padded for i in range(len(w) - n + 1)]
            if n
            else words
        )

    languages = sorted({lang for lang, _ in train_rows})
    ngram_sizes = (0, 5, 4, 3, 2, 1)
    corpora = [
        " ".join(doc for label, doc in train_rows if label == lang)
        for lang in languages
    ]
    counts = {
        n: [Counter(extract_features(corpus, n)) for corpus in corpora]
        for n in ngram_sizes
    }
    log_scores = np.zeros(len(languages))
    for word in extract_features(text, 0):
        for n in ngram_sizes:
            if known_features := [
                f for f in extract_features(word, n) if any(f in c for c in counts[n])
            ]:
                freqs = [
                    [c[f] / c.total() or 1e-8 for c in counts[n]]
                    for f in known_features
                ]
                log_scores += np.log10(freqs).mean(axis=0)
                break
    relative_scores = (log_scores - log_scores.max()) / math.sqrt(
        len(extract_features(text, 0))
    )
    return languages[log_scores.argmax()], 1 / (10**relative_scores).sum()


def test_scores_known_words_by_frequency(model):
    assert model.languages == ("aa", "bb")
    single, repeated, mixed = predict(model, "TAM!", "tam tam tam tam", "tam tam rux")
    assert single == ("aa", 0.75) and repeated == ("aa", 0.9) and mixed[0] == "bb"


def test_unseen_words_back_off_to_longest_known_ngrams(model):
    prefix_pred, a_pred, u_pred, unknown_pred = predict(
        model, "tamxurxu", "qaq", "quq", "漢字"
    )
    # Only the 4-gram " tam" is known, so backoff stops before the unigrams that favour "bb".
    assert prefix_pred == ("aa", 0.75)
    # No bigram is known, so scoring backs off to unigrams: "a" has 3:1 odds and "q" is unknown.
    assert a_pred == ("aa", 0.75)
    assert u_pred[0] == "bb"
    assert unknown_pred == ("aa", 0.5)


def test_handles_edge_case_rows(spark, model):
    rows = edge_case_documents()
    predictions = identify_languages(
        create_df(spark, rows, clashing=["score", "_fields"]), model
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in ("aa", "bb")) if has_letter else row[-2:] == ("und", 0)
        assert 0 <= row.score <= 1 and row["_fields"] == "mine"


def test_long_text_is_not_truncated(spark, model):
    docs = spark.range(1).selectExpr(
        "repeat('kol ', 600000 + id) || repeat('rux ', 700000) text"
    )
    assert identify_languages(docs, model, keep_text=False).first().lang_pred == "bb"


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = fit_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert identify_languages(create_df(spark, [(1, "tam")]), empty_model).first()[
        2:
    ] == ("und", 0)
    assert identify_languages(create_df(spark, []), model).collect() == []


def test_broadcast_limit_does_not_affect_predictions(large):
    syllables_by_lang = {
        "aa": ("ba", "ko", "mi", "ten"),
        "bb": ("ab", "ok", "mi", "ten"),
    }
    train_rows = [
        (lang, generate_prose(lang, 2_000, syllables))
        for lang, syllables in syllables_by_lang.items()
    ]
    texts = [
        generate_prose(99, 9, syllables) for syllables in syllables_by_lang.values()
    ]
    texts += [
        "mi-ten,mi-ten tenmi",
        "mimimimimi",
        "zmiz tentententen",
        "zz",
        "miten mitenmi b",
    ]
    expected = [reference_predict(train_rows, text) for text in texts]
    assert [lang for lang, _ in expected[:2]] == ["aa", "bb"]
    fitted_model = fit_language_model(create_df(large, train_rows, LABELLED_SCHEMA))
    for limit in (0, 40, 240):
        assert predict(fitted_model, *texts, max_broadcast=limit) == expected


def test_held_out_accuracy(spark, medium_data):
    labels = dict(read_table_rows(medium_data, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, medium_data).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(correct) >= math.ceil(0.97 * len(correct))
